"""End-to-end CLI tests, from the landing directory to dashboard metrics.

The malformed records are synthetic.
"""

import json
import re
import shutil

import pytest

from deedlens.cli import main
from deedlens.jobs.export import read_exported_mart
from deedlens.jobs.incremental import MartStore
from deedlens.jobs.reload import SalesByFile
from deedlens.jobs.upsert import CurrentSales
from deedlens.plans.marts.definitions import SEASONAL_MART
from deedlens.runtime import generate_unique_name
from deedlens.sources.lake import LOAD_DIRS
from tests.builders import (
    NORTH,
    record,
    values,
    write_alias_file,
    write_extract,
    write_lines,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("deedlens.cli.build_session", lambda: spark)

    def run_command(*args, **options):
        flags = [
            part for name, value in options.items() for part in (f"--{name}", value)
        ]
        return main([str(part) for part in (*args, *flags)])

    return run_command


@pytest.fixture
def files(tmp_path):
    growing_city_records = [record()] * 10 + [record(date_gregorian="2022/01/01")] * 40
    write_extract(
        tmp_path / "drop",
        "Deed-Sales-1.csv",
        [*growing_city_records, record(region_ar="new")],
    )
    return {
        "extracts": tmp_path / "drop",
        "aliases": write_alias_file(tmp_path),
        "lake": tmp_path / "lake",
    }


def test_running_stages_individually_populates_dashboard(spark, run, files, tmp_path):
    schema = generate_unique_name("market")
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "figures"
    city_names_file = write_lines(
        tmp_path / "names.csv", ["city,city_en", "Aston,Old", "Aston,Latin Aston"]
    )

    assert run("ingest", **files, table=f"{schema}.deeds") == 0
    source_args = ("--from-lake", files["lake"])
    assert run("transform", *source_args, aliases=files["aliases"], schema=schema) == 0
    spark.sql(f"DROP TABLE {schema}.emerging_cities")
    assert run("export", schema=schema, exports=exports_dir) == 0
    assert (
        run(
            "dashboard",
            "--city-names",
            city_names_file,
            exports=exports_dir,
            years=2022,
            output=output_dir,
        )
        == 0
    )

    dashboard_df = spark.read.parquet(str(output_dir))
    assert dashboard_df.filter("tile = 'leaderboard'").count() == 1
    assert set(values(dashboard_df)) >= {
        ("kpi", "all", "total_transactions", 51.0),
        ("heatmap", "North", "Q1", 40.0),
        ("leaderboard", "1", "Latin Aston", 100.0),
        ("price", "2020-Q1", "Residential", 1000.0),
    }


def test_refresh_then_dashboard_in_arabic_then_relabel(
    spark, run, files, tmp_path, capsys
):
    assert (
        run(
            "refresh",
            **files,
            schema=generate_unique_name("market"),
            exports=tmp_path / "exports",
        )
        == 0
    )
    assert run("dashboard", exports=tmp_path / "exports", lang="ar", regions=NORTH) == 0
    assert NORTH in capsys.readouterr().out
    assert run("dashboard", "--choices", exports=tmp_path / "exports", lang="ar") == 0
    assert re.search(rf"region *\|1 *\|North *\|{NORTH}", capsys.readouterr().out)
    assert run("compact", lake=files["lake"]) == 0

    updated_aliases = write_alias_file(
        tmp_path / "grown", [("canonical", "Newland", "new")]
    )
    assert run("relabel", lake=files["lake"], aliases=updated_aliases) == 0
    assert "Newland" in capsys.readouterr().out
    assert values(spark.table("warehouse.deeds"), "region_en") == {
        "North": 50,
        "Newland": 1,
    }


def test_invalid_file_is_reported_and_fails_ingest(run, files, capsys):
    write_extract(
        files["extracts"], "Deed-Sales-2.csv", [record()], ["area", "surprise"]
    )
    assert run("inspect", extracts=files["extracts"]) == 0
    assert "surprise" in capsys.readouterr().out
    assert run("audit", extracts=files["extracts"]) == 0
    assert run("ingest", **files) == 1


def test_watch_and_query(spark, run, files, tmp_path, data_dir, capsys):
    assert run("watch", **files, progress=tmp_path / "progress") == 0
    assert spark.read.parquet(str(files["lake"])).count() == 51
    assert run("query", "profile_load", data=data_dir) == 0
    assert "region_count" in capsys.readouterr().out


def test_csv_delivery_commands_are_idempotent(spark, run, files, tmp_path, capsys):
    write_extract(
        files["extracts"],
        "Deed-Sales-2.csv",
        [record(price=p) for p in ("9", "7", "x")],
    )
    source_options = {"extracts": files["extracts"], "aliases": files["aliases"]}
    for _ in range(2):
        assert run("reload", **source_options, store=tmp_path / "by-file") == 0
        assert (
            run(
                "upsert", **source_options, store=tmp_path / "current", delivery="first"
            )
            == 0
        )
        assert (
            run("append", **source_options, store=tmp_path / "marts", delivery="first")
            == 0
        )
        assert (
            run("quarantine", extracts=files["extracts"], store=tmp_path / "rejected")
            == 0
        )

    assert "price_unparsable|1" in capsys.readouterr().out
    assert values(spark.read.parquet(str(tmp_path / "rejected")), "row_id") == {3: 1}
    assert SalesByFile(spark, str(tmp_path / "by-file")).read().count() == 53
    assert values(CurrentSales(spark, str(tmp_path / "current")).read(), "price") == {
        7.0: 1
    }
    seasonal_df = MartStore(spark, str(tmp_path / "marts")).read(SEASONAL_MART)
    assert values(seasonal_df, "transaction_count") == {12: 1, 40: 1, 1: 1}


def test_upsert_applies_correction_regardless_of_other_files_in_first_delivery(
    spark, run, files, tmp_path
):
    options = {"aliases": files["aliases"], "store": tmp_path / "current"}
    for index in range(40):
        write_extract(files["extracts"], f"Deed-Sales-0{index}.csv", [record()] * 5)
    write_extract(files["extracts"], "Deed-Sales-z.csv", [record()])
    write_extract(
        tmp_path / "again", "Deed-Sales-z.csv", [record(), record(price="999")]
    )

    assert run("upsert", extracts=files["extracts"], delivery="first", **options) == 0
    assert run("upsert", extracts=tmp_path / "again", delivery="second", **options) == 0
    assert values(CurrentSales(spark, str(options["store"])).read(), "price") == {
        999.0: 1
    }


def test_reloading_file_without_records_deletes_its_sales(spark, run, files, tmp_path):
    options = {
        "extracts": files["extracts"],
        "aliases": files["aliases"],
        "store": tmp_path / "s",
    }
    assert run("reload", **options) == 0
    write_extract(files["extracts"], "Deed-Sales-1.csv", [])
    assert run("reload", **options) == 0
    assert SalesByFile(spark, str(options["store"])).read().count() == 0


def test_append_rejects_reused_delivery_name_with_changed_data(run, files, tmp_path):
    options = {
        "extracts": files["extracts"],
        "aliases": files["aliases"],
        "store": tmp_path / "s",
    }
    assert run("append", delivery="d", **options) == 0
    write_extract(
        files["extracts"], "Deed-Sales-1.csv", [record(date_gregorian="2020/05/01")]
    )
    assert run("append", delivery="d", **options) == 1


def test_empty_file_is_reported_and_fails_ingest(run, files, capsys):
    write_lines(files["extracts"] / "Deed-Sales-empty.csv", [])
    assert run("inspect", extracts=files["extracts"]) == 0
    assert "Deed-Sales-empty.csv" in capsys.readouterr().out
    assert run("ingest", **files) == 1


def test_streaming_sink_rejects_batch_writes_and_new_checkpoint(
    spark, run, files, tmp_path
):
    assert run("watch", **files, progress=tmp_path / "progress") == 0
    updated_aliases = write_alias_file(
        tmp_path / "grown", [("canonical", "Newland", "new")]
    )

    assert run("watch", **files, progress=tmp_path / "new-progress") == 1
    assert run("relabel", lake=files["lake"], aliases=updated_aliases) == 1
    assert (
        run(
            "reload",
            extracts=files["extracts"],
            aliases=updated_aliases,
            store=files["lake"],
        )
        == 1
    )
    assert run("ingest", **files) == 1
    assert spark.read.parquet(str(files["lake"])).count() == 51


def test_lakes_and_exports_without_success_marker_are_rejected(run, files, tmp_path):
    exports_dir = tmp_path / "exports"
    assert (
        run(
            "refresh",
            **files,
            schema=generate_unique_name("market"),
            exports=exports_dir,
        )
        == 0
    )
    for output_dir in (files["lake"] / LOAD_DIRS[0], exports_dir / SEASONAL_MART.name):
        (output_dir / "_SUCCESS").unlink()
    assert run("transform", "--from-lake", files["lake"], aliases=files["aliases"]) == 1
    assert run("dashboard", exports=exports_dir) == 1


def test_replayed_delivery_does_not_revert_in_place_correction(
    spark, run, files, tmp_path
):
    options = {
        "extracts": tmp_path / "one",
        "aliases": files["aliases"],
        "store": tmp_path / "s",
    }
    for price in ("100", "999", "100"):
        write_extract(options["extracts"], "Deed-Sales-1.csv", [record(price=price)])
        assert run("upsert", delivery=price, **options) == 0
    assert values(CurrentSales(spark, str(options["store"])).read(), "price") == {
        999.0: 1
    }


def test_watch_rejects_stale_checkpoint_and_unpartitioned_table(
    spark, run, files, tmp_path
):
    assert run("watch", **files, progress=tmp_path / "progress") == 0
    stale_checkpoint = shutil.copytree(tmp_path / "progress", tmp_path / "backup")
    write_extract(files["extracts"], "Deed-Sales-2.csv", [record()])
    assert run("watch", **files, progress=tmp_path / "progress") == 0
    assert run("watch", **files, progress=stale_checkpoint) == 1

    spark.range(3).write.parquet(str(tmp_path / "flat"))
    assert (
        run("watch", **files | {"lake": tmp_path / "flat"}, progress=tmp_path / "other")
        == 1
    )


def test_inspect_skips_unrelated_file_with_long_first_line(run, files, capsys):
    write_lines(
        files["extracts"] / "manifest.json",
        [json.dumps(dict.fromkeys(range(5000), "x"))],
    )
    assert run("inspect", extracts=files["extracts"]) == 0
    assert "skipped" in capsys.readouterr().out


def test_truncated_preview_shows_invalid_file_and_total_row_count(
    run, files, capsys, monkeypatch
):
    monkeypatch.setattr("deedlens.cli.PREVIEW_ROWS", 1)
    write_extract(files["extracts"], "Deed-Sales-z.csv", [record()], ["area"])
    assert run("inspect", extracts=files["extracts"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "Deed-Sales-z.csv" in stdout
        and "1 file(s) cannot" in stdout
        and "2 rows" in stdout
    )


def test_check_fails_for_stale_or_missing_mart(run, files):
    table_options = {
        "schema": (schema := generate_unique_name("market")),
        "table": f"{schema}.deeds",
    }
    assert run("ingest", **files, table=table_options["table"]) == 0
    assert run("check", **table_options) == 1
    assert run("transform", aliases=files["aliases"], **table_options) == 0
    assert run("check", **table_options) == 0
    write_extract(files["extracts"], "Deed-Sales-2.csv", [record()])
    assert run("ingest", **files, table=table_options["table"]) == 0
    assert run("check", **table_options) == 1


@pytest.mark.parametrize("command", ["watch", "reload", "upsert", "append", "publish"])
def test_output_of_each_load_command_can_be_exported(
    spark, run, files, tmp_path, command
):
    target_dir = files.pop("lake")
    exports_dir = tmp_path / "exports"
    schema = generate_unique_name("market")
    options = {
        "watch": {"lake": target_dir, "progress": tmp_path / "progress"},
        "reload": {"store": target_dir},
        "publish": {"store": target_dir, "delivery": "1", "exports": exports_dir},
    }
    assert (
        run(
            command,
            **files,
            **options.get(command, {"store": target_dir, "delivery": "1"}),
        )
        == 0
    )
    if command == "append":
        assert run("export", "--from-store", target_dir, exports=exports_dir) == 0
    elif command != "publish":
        assert (
            run(
                "transform",
                "--from-lake",
                target_dir,
                aliases=files["aliases"],
                schema=schema,
            )
            == 0
        )
        assert run("export", schema=schema, exports=exports_dir) == 0
    counts = values(
        read_exported_mart(spark, str(exports_dir), SEASONAL_MART), "transaction_count"
    )
    assert sum(counts.elements()) == (1 if command == "upsert" else 51)
