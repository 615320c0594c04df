"""End-to-end tests for the ingest, transform and export jobs, from CSV extracts to dashboard files.

The malformed records are synthetic test data.
"""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from deedlens.jobs import export as export_job
from deedlens.jobs import ingest as ingest_job
from deedlens.jobs import refresh as refresh_job
from deedlens.jobs import transform as transform_job
from deedlens.jobs.check import ChecksFailed
from deedlens.jobs.export import read_exported_lines
from deedlens.jobs.ingest import IngestReport, ingest
from deedlens.jobs.refresh import refresh
from deedlens.jobs.transform import transform
from deedlens.operators.checks import AcceptedValues
from deedlens.plans.marts.definitions import MODEL_CHECKS, SEASONAL_MART
from deedlens.plans.quality.files import audit_row_counts
from deedlens.runtime import generate_unique_name
from deedlens.schemas import ALIAS_FILE, SALES
from deedlens.sources.catalog import register_table
from deedlens.sources.extract_files import ExtractError, open_extracts
from deedlens.sources.filesystem import StorageError
from deedlens.sources.lake import open_sales_lake
from tests.builders import (
    aliases,
    record,
    sale,
    sales,
    values,
    write_alias_file,
    write_extract,
)
from tests.stops import SimulatedCrash, crash_after, crash_before

FIRST = "Deed-Sales-2020-Q1.csv"
SECOND = "Deed-Sales-2021-Q2.csv"
THIRD = "Deed-Sales-2023-Q1.csv"


@pytest.fixture
def drop(tmp_path):
    extract_dir = tmp_path / "drop"
    write_extract(
        extract_dir,
        FIRST,
        [record()] * 10 + [record(price="0"), record(date_gregorian="?")],
    )
    late_record = record(city_raw=" Bray", date_gregorian="2020/12/31")
    write_extract(
        extract_dir,
        SECOND,
        [late_record],
        ["area", "price", "date_gregorian", "city_raw"],
    )
    write_extract(
        extract_dir, THIRD, [record(date_gregorian="1/5/2023", city_raw=" Aston ")] * 20
    )
    return extract_dir


@pytest.fixture
def load(tmp_path, drop):
    return {
        "extract_dir": str(drop),
        "alias_file": write_alias_file(tmp_path),
        "lake_dir": str(tmp_path / "the lake's folder"),
        "table": f"{generate_unique_name('warehouse')}.deeds",
    }


@pytest.fixture
def everything(tmp_path, load):
    return load | {
        "schema": generate_unique_name("market"),
        "export_dir": str(tmp_path / "exports"),
    }


def test_ingest_reconciles_row_counts(spark, load):
    assert ingest(spark, **load) == IngestReport(3, 33, 1, 32, 1, 32, 2, 2, 2020, 2023)

    sales_df = spark.table(load["table"])
    assert values(
        sales_df, "region_en", "city", "district", "year_quarter", "source_file"
    ) == {
        ("North", "Aston", "Mill", 202001, FIRST): 10,
        ("North", "Aston", "Mill", None, FIRST): 1,
        ("Unknown", " Bray", "", 202004, SECOND): 1,
        ("North", "Aston", "Mill", 202301, THIRD): 20,
    }
    assert values(sales_df, *SALES.names) == values(
        open_sales_lake(spark, load["lake_dir"]).read()
    )


def test_ingest_rerun_overwrites_previous_load(spark, load, drop):
    ingest(spark, **load)
    for file_name in (FIRST, SECOND, THIRD):
        write_extract(drop, file_name, [])
    assert ingest(spark, **load) == IngestReport(3, 0, 0, 0, 0, 0, 0, 0, None, None)
    assert spark.table(load["table"]).count() == 0


def test_missing_price_column_fails_before_overwrite(spark, load, drop):
    ingest(spark, **load)
    write_extract(drop, "Deed-Sales-new.csv", [record()], ["area", "date_gregorian"])
    with pytest.raises(ExtractError, match="Deed-Sales-new.csv lacks price"):
        ingest(spark, **load)
    assert spark.table(load["table"]).count() == 32


def test_write_failure_preserves_existing_table(spark, load):
    ingest(spark, **load)
    failing_predicate = raise_error(concat(lit("disk full"), "source_file")).isNull()
    for _ in range(2):
        with patch.object(ingest_job, "is_sale", return_value=failing_predicate):
            with pytest.raises(Exception, match="disk full"):
                ingest(spark, **load)
        spark.catalog.refreshTable(load["table"])
        assert spark.table(load["table"]).count() == 32
        assert open_sales_lake(spark, load["lake_dir"]).read().count() == 32
    assert ingest(spark, **load).row_count == 32


def test_transform_rejects_table_without_success_marker(spark, load, tmp_path):
    ingest(spark, **load)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    with pytest.raises(StorageError, match="not written to the end"):
        transform(spark, load["table"], generate_unique_name("market"), aliases(spark))


def test_ingest_does_not_overwrite_unrelated_files_or_managed_tables(spark, load, drop):
    with pytest.raises(StorageError, match=FIRST):
        ingest(spark, **load | {"lake_dir": str(drop)})
    assert (drop / FIRST).exists()

    managed_table = generate_unique_name("managed")
    spark.range(3).write.saveAsTable(managed_table)
    with pytest.raises(StorageError, match="managed table"):
        ingest(spark, **load | {"table": managed_table})
    assert spark.table(managed_table).count() == 3


def test_row_count_audit_includes_empty_files(spark, drop):
    write_extract(drop, SECOND, [])
    assert set(values(audit_row_counts(open_extracts(spark, str(drop))))) == {
        (FIRST, 12, 1, 11, 1),
        (SECOND, 0, 0, 0, 0),
        (THIRD, 20, 0, 20, 0),
    }


def test_transform_reports_failed_check_and_keeps_models_queryable(spark, tmp_path):
    schema = generate_unique_name("market")
    lake = open_sales_lake(spark, str(tmp_path / "lake"))
    lake.overwrite(sales(spark, [sale(), sale(quarter=5), sale(price=0.0)]))
    register_table(lake, f"{schema}.deeds")

    transform(spark, f"{schema}.deeds", schema, aliases(spark))
    spark.sql(f"DROP TABLE {schema}.seasonal_patterns")
    report = transform(spark, f"{schema}.deeds", schema, aliases(spark))

    assert set(values(report.models)) == {
        ("staged_sales", 2, 6, 0),
        ("seasonal_patterns", 2, 3, 1),
        ("emerging_cities", 0, 2, 0),
        ("deal_size_trends", 2, 2, 0),
        ("region_aliases", 3, 0, 0),
    }
    assert spark.table(f"{schema}.region_aliases").columns == ALIAS_FILE.names
    assert values(spark.sql(f"SELECT quarter FROM {schema}.seasonal_patterns")) == {
        1: 1,
        5: 1,
    }
    with pytest.raises(
        ChecksFailed, match="seasonal_patterns.quarter fails accepted_values in 1"
    ):
        report.require_passed()


def test_refresh_rerun_after_crash_matches_uninterrupted_run(
    spark, everything, tmp_path
):
    refresh(spark, **everything)
    expected_rows = values(read_exported_lines(spark, everything["export_dir"]))
    assert sum(row[-3] for row in expected_rows if row[0] == SEASONAL_MART.name) == 31

    crash_points = [
        crash_before(ingest_job, "register_table"),
        crash_before(transform_job, "publish_view"),
        crash_after(refresh_job, "transform"),
        crash_after(export_job, "write_export"),
    ]
    for attempt, crash_point in enumerate(crash_points):
        everything["export_dir"] = str(tmp_path / f"exports-{attempt}")
        with crash_point, pytest.raises(SimulatedCrash):
            refresh(spark, **everything)
        refresh(spark, **everything)
        assert (
            values(read_exported_lines(spark, everything["export_dir"]))
            == expected_rows
        )


def test_refresh_exports_new_data_unless_a_check_fails(
    spark, everything, drop, monkeypatch
):
    def read_exported_quarters():
        return set(
            values(read_exported_lines(spark, everything["export_dir"]), "quarter")
        )

    monkeypatch.setitem(
        MODEL_CHECKS, SEASONAL_MART.name, [AcceptedValues("quarter", (1, 2, 4))]
    )
    refresh(spark, **everything)
    write_extract(drop, "Deed-Sales-spring.csv", [record(date_gregorian="2024/05/01")])
    refresh(spark, **everything)
    assert read_exported_quarters() == {1, 2, 4, None}

    write_extract(drop, "Deed-Sales-summer.csv", [record(date_gregorian="2024/08/01")])
    with pytest.raises(ChecksFailed):
        refresh(spark, **everything)
    assert read_exported_quarters() == {1, 2, 4, None}
