"""Small input tables consisting mostly of edge cases. The malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from deedlens.functions.classes import CLASS_LABELS
from deedlens.schemas import REPORT_SELECTIONS
from deedlens.sources.layouts import (
    ALTERNATE_HEADERS,
    BYTE_ORDER_MARK,
    STANDARD_HEADERS,
)
from deedlens.sources.tables import TABLE_SCHEMAS, get_table_path
from tests import builders
from tests.builders import DIRECTION_MARK, NO_BREAK_SPACE, NORTH, RESIDENTIAL, SOUTH

# The ligature sorts before the emoji by code point, but after it by UTF-16 code unit.
LIGATURE = "\N{ARABIC LIGATURE LAM WITH ALEF ISOLATED FORM}"
EMOJI = "\N{HOUSE BUILDING}"

ALIASES = [
    (SOUTH, "South", "الشمال"),
    (NORTH, "Northern", NORTH),
    (NORTH, "North", "الشمال"),
    (SOUTH, "South", "الجنوب"),
    (SOUTH, "South", " padded "),
    (SOUTH, "South", None),
    ("", "Blank", "blank"),
    (None, None, None),
    ('East, "upper"', "East", "NA"),
    ("unlabelled", "West", "west"),
    ("unlabelled", "", ""),
]
STORED_REGIONS = (
    [(NORTH, "North")] * 8
    + [(SOUTH, "South")] * 5
    + [
        (None, "North"),
        (NORTH, "Northern"),
        ("North", "Unknown"),
        (None, "Unknown"),
        ("", "Unknown"),
        (" الجنوب\t", "Unknown"),
        ("west", "Unknown"),
        (SOUTH, "Unknown"),
        (LIGATURE, "Unknown"),
        (EMOJI, "Unknown"),
        ('two\r\nlines, "quoted" \\', "Unknown"),
    ]
)
CITIES = (
    ["Aston"] * 6 + ["Bray"] * 3 + ["", "", None, " Bray ", "NA", "#1", LIGATURE, EMOJI]
)
NOTE = "ملاحظة طويلة " * 20
DISTRICTS = ["Mill"] * 6 + [
    "Mil",
    "Hill",
    "M",
    EMOJI,
    "",
    None,
    NOTE,
    NOTE + "!",
    NOTE[1:],
]
CLASSES = [RESIDENTIAL] * 6 + [*CLASS_LABELS, RESIDENTIAL + " ", "", None]
FILE_NAMES = [
    "Deed-Sales-2020-Q1-001.csv",
    "Deed-Sales-2021-Q4-001.csv",
    "Deed-Sales-12022-Q5-2022-Q2.csv",
    "deed-sales-2020-q1-001.csv",
    "a/b=c%20 d.csv",
    "",
]

REGION_TEXTS = ["الشمال"] * 4 + [
    f"{NO_BREAK_SPACE}الجنوب\t",
    SOUTH,
    f" {SOUTH}",
    f"{DIRECTION_MARK}الشمال",
    "padded",
    " padded ",
    "blank",
    "west",
    "N",
    " ",
    "",
    None,
]
NUMBER_TEXTS = ["1,250,000", "1000", "1,000", "2.5"] * 8 + [
    *(
        ".5",
        "5.",
        "1e3",
        "+7E-1",
        f"{NO_BREAK_SPACE}12\t",
        ", 12",
        "0",
        "-0",
        "-3",
        "2.7",
    ),
    *(
        "1e30",
        "1e999",
        "9223372036854775808",
        "NAN",
        "inf",
        "12d",
        "0x1p3",
        "1 000",
        "٢",
        ".",
        "",
    ),
    *("N/A", None),
]
DATE_TEXTS = ["2020/01/05", "2021/7/9", "1/5/2023", "2024-03-01"] * 6 + [
    *(
        "13/5/2023",
        "2024-3-1 23:59:59",
        "2020/01/05 9:05",
        f"{NO_BREAK_SPACE}2022/2/2 ",
    ),
    *("2020/02/29", "2021/02/29", "31/31/2020", "2020/01/05 24:00", "2020-01-05 10:00"),
    *(
        "1677/12/31",
        "1678/01/01",
        "12/31/2261",
        "1/1/2262",
        "1441/05/10",
        "20/1/5",
        "",
        None,
    ),
]
PLACE_TEXTS = ["Aston / Mill"] * 4 + [
    *("Aston／Mill/East", "Bray/A／B", "Bray", "Bray/", " / ", "", None),
    f'{EMOJI}{NO_BREAK_SPACE}/ a, "b"',
    f"Aston/{NOTE}",
]
SELECTIONS = [
    (1, "en", None, None, None),
    (2, "ar", None, [2021, None, 2021], 1),
    (3, "en", [], None, 15),
    (4, "ar", [NORTH, None, "South", "South"], [], 99),
    (5, "ar", ["North"], [2020, 2031], 5),
    (6, "fr", ["North", SOUTH, "*", "unknown"], None, 6),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables with edge-case data and return the data directory."""
    rng = random.Random(seed)
    tables = {
        "warehouse_deeds": _generate_sales(rng, 2500),
        "standard_extracts": builders.add_row_ids(_generate_raw_records(rng, 900)),
        "alternate_extracts": builders.add_row_ids(_generate_raw_records(rng, 500)),
        "extract_lines": _generate_extract_lines(rng),
        "region_aliases": builders.make_alias_rows(ALIASES),
        "city_names": [
            {"city": city, "city_en": "Latin"} for city in ("Aston", LIGATURE, "Other")
        ],
        "report_selections": [
            dict(zip(REPORT_SELECTIONS.names, row)) for row in SELECTIONS
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return _write(data_dir, tables)


def write_empty_tables(data_dir: Path) -> str:
    """Write all input tables without rows and return the data directory."""
    return _write(data_dir, {name: [] for name in TABLE_SCHEMAS})


def _write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            builders.make_arrow_table(rows, TABLE_SCHEMAS[name]),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def _generate_sales(rng: random.Random, count: int) -> list[dict]:
    def sample_measure(typical_value: float) -> float:
        if rng.random() < 0.03:
            return rng.choice([0.0, -5.0, math.nan, math.inf])
        return rng.choice(
            [typical_value, round(typical_value * rng.lognormvariate(0, 1.5), 2) + 0.01]
        )

    rows = []
    for _ in range(count):
        sale_date = date(rng.choice([2020, 2021, 2023, 2024]), 1, 1) + timedelta(
            rng.randrange(365)
        )
        region_ar, region_en = rng.choice(STORED_REGIONS)
        row = builders.sale(
            sale_date.isoformat(),
            region_ar=region_ar,
            region_en=region_en,
            city=rng.choice(CITIES),
            district=rng.choice(DISTRICTS),
            property_classification=rng.choice(CLASSES),
            property_type=rng.choice(["flat", "plot", "", None]),
            property_count=rng.choice([1, 1, 1, 3, 0, -1, 2**62]),
            area=sample_measure(200.0),
            price=sample_measure(90000.0),
            source_file=rng.choice(FILE_NAMES),
        )
        for column in ("date_gregorian", "year", "quarter", "year_quarter"):
            row[column] = None if rng.random() < 0.03 else row[column]
        row["quarter"] = 5 if rng.random() < 0.01 else row["quarter"]
        rows.append(row)
    redelivered_rows = [
        row | {"source_file": rng.choice(FILE_NAMES)} for row in rows[:100] * 3
    ]
    return rows + rows[:50] + redelivered_rows


def _generate_raw_records(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "source_file": rng.choice(FILE_NAMES[1:]),
            "region_ar": rng.choice(REGION_TEXTS),
            "city_raw": rng.choice(CITIES),
            "city_district": rng.choice(PLACE_TEXTS),
            "district": rng.choice([" Mill", *DISTRICTS]),
            "plat": rng.choice(["1", " 1", "2", " ", None]),
            "parcel": rng.choice(["7", "7\t", "8", ""]),
            "transaction_ref": rng.choice(
                [f" {rng.randrange(300) * 9973}"] * 8 + [" ", None]
            ),
            "date_gregorian": rng.choice(DATE_TEXTS),
            "date_hijri": rng.choice([f"1441/05/{rng.randrange(40):02} ", "", None]),
            "property_classification": rng.choice(CLASSES),
            "property_type": rng.choice(["flat", None]),
            "property_count": rng.choice(["1", *NUMBER_TEXTS]),
            "price": rng.choice(NUMBER_TEXTS),
            "area": rng.choice(NUMBER_TEXTS),
            "price_per_m2_original": rng.choice(["1", "400", *NUMBER_TEXTS]),
        }
        for _ in range(count)
    ]


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    standard_columns = list(STANDARD_HEADERS.values())
    alternate_columns = list(ALTERNATE_HEADERS.values())
    columns_by_file = {
        "Deed-Sales-2020-Q1-001.csv": standard_columns,
        "Deed-Sales-2020-Q2 (نسخة) 100%+[1].csv": [
            'note, "free"',
            *reversed(standard_columns),
        ],
        "Deed-Sales-2020-Q3-001.csv": [
            column for column in standard_columns if column != "city_district"
        ],
        "Deed-Sales-.csv": ["area", "date_gregorian", "price"],
        "Deed-Sales-2023-Q1-001.csv": alternate_columns,
        "Deed-Sales-2023-Q1-002.csv": [
            column for column in alternate_columns if column != "district"
        ],
        "deed-sales-2020-Q1-001.csv": standard_columns,
        "Deed-Sales-2020-Q1-001.csv.bak": ["price"],
    }
    lines_by_file = {"Deed-Sales-2025-Q1-009.csv": builders.extract_lines("", [])}
    for file_name, columns in columns_by_file.items():
        header, *lines = builders.extract_lines(
            file_name, _generate_raw_records(rng, 120), columns
        )
        padded_header = (
            rng.choice(["", BYTE_ORDER_MARK])
            + header
            + rng.choice(["", NO_BREAK_SPACE])
        )
        lines_by_file[file_name] = [
            padded_header,
            "",
            *lines,
            "cut short",
            header,
            ",",
            lines[0],
            "",
        ]
    return [
        {"file_name": file_name, "line_no": 3 * index - 5, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
