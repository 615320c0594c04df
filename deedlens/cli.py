"""Command-line interface, run as ``python -m deedlens <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, desc

from deedlens.jobs.check import (
    ChecksFailed,
    check_published,
    format_failures,
    raise_on_failures,
)
from deedlens.jobs.compact import TARGET_FILE_BYTES, compact
from deedlens.jobs.export import (
    dashboard,
    get_dashboard_filter_options,
    export_published_marts,
    export_tables,
)
from deedlens.jobs.incremental import MartStore
from deedlens.jobs.ingest import ingest
from deedlens.jobs.publish import PublishedStore
from deedlens.jobs.quarantine import write_quarantine
from deedlens.jobs.refresh import refresh
from deedlens.jobs.relabel import relabel_unknown_regions
from deedlens.jobs.reload import SalesByFile
from deedlens.jobs.stores import register_store
from deedlens.jobs.transform import transform
from deedlens.jobs.upsert import CurrentSales
from deedlens.named_queries import QUERIES
from deedlens.operators.columns import conform_to_schema
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.plans.dashboard.selection import ARABIC, DEFAULT_TOP_N, ENGLISH, Selection
from deedlens.plans.marts.definitions import GROWTH_MART, MARTS
from deedlens.plans.quality.files import audit_row_counts, layout_drift
from deedlens.runtime import store
from deedlens.schemas import CITY_NAMES
from deedlens.session import build_session
from deedlens.sources.catalog import quoted, refresh_table
from deedlens.sources.extract_files import ExtractError, ExtractFiles, open_extracts
from deedlens.sources.filesystem import StorageError, require_success_marker
from deedlens.sources.lake import open_delivery_lake, open_sales_lake
from deedlens.sources.layouts import EXTRACT_PATTERN
from deedlens.sources.lookup_files import read_alias_file, read_city_name_file
from deedlens.streaming.ingest import ingest_arriving_files

log = logging.getLogger(__name__)

PREVIEW_ROWS = 1000

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder with the input tables as Parquet"},
    "--extracts": {"required": True, "help": "folder of CSV extracts"},
    "--pattern": {
        "default": EXTRACT_PATTERN,
        "help": "files to read (default: %(default)s)",
    },
    "--aliases": {"required": True, "help": "CSV file of region spellings"},
    "--lake": {"required": True, "help": "folder of the Parquet lake"},
    "--from-lake": {
        "help": "first register the sales in this lake or store as the table"
    },
    "--from-store": {
        "help": "export the marts that append keeps here, not those of the schema"
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size of merged files",
    },
    "--choices": {
        "action": "store_true",
        "help": "list the regions and years on offer instead",
    },
    "--table": {
        "default": "warehouse.deeds",
        "help": "sales table (default: %(default)s)",
    },
    "--schema": {
        "default": "market",
        "help": "schema of the models (default: %(default)s)",
    },
    "--exports": {"required": True, "help": "folder of the exported marts"},
    "--store": {
        "required": True,
        "help": "folder in which the command keeps its tables",
    },
    "--delivery": {
        "required": True,
        "help": "name that sorts by time; reuse it only for a repeat",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--city-names": {"help": "CSV file of Latin city names"},
    "--lang": {
        "choices": [ENGLISH, ARABIC],
        "default": ENGLISH,
        "help": "language of labels",
    },
    "--regions": {"nargs": "*", "help": "regions in that language (default: all)"},
    "--years": {
        "nargs": "*",
        "type": int,
        "help": "years of the seasonal tile (default: all)",
    },
    "--top": {
        "type": int,
        "default": DEFAULT_TOP_N,
        "help": "cities in the growth tile, 5 to 30",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; otherwise print a preview"
    },
}


def _extracts(spark: SparkSession, args: argparse.Namespace) -> ExtractFiles:
    extracts = open_extracts(spark, args.extracts, args.pattern)
    extracts.require_loadable()
    return extracts


def _load_region_lookup(spark: SparkSession, args: argparse.Namespace) -> RegionLookup:
    return RegionLookup.from_aliases(read_alias_file(spark, args.aliases))


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report missing, unknown and reordered columns before a load."""
    all_files = open_extracts(spark, args.extracts, pattern="*")
    drift_df = layout_drift(
        all_files.headers.select("file_name", "header_line"), args.pattern
    )
    print(f"{drift_df.filter(~col('loadable')).count()} file(s) cannot be loaded.")
    has_expected_columns = concat("missing_columns", "unknown_headers") == ""
    return drift_df.orderBy(
        asc_nulls_last("loadable"), has_expected_columns, "file_name"
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows a load would read, reject and keep for each file."""
    audit_df = store(
        audit_row_counts(open_extracts(spark, args.extracts, args.pattern)), "audit"
    )
    count_columns = [name for name in audit_df.columns if name.startswith("rows_")]
    audit_df.agg(*(F.sum(name).alias(f"all_{name}") for name in count_columns)).show()
    return audit_df.orderBy(desc("rows_rejected"), desc("rows_undated"), "source_file")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the extracts into the lake and the warehouse table."""
    ingest(spark, args.extracts, args.aliases, args.lake, args.table, args.pattern)


def _resolve_source_table(spark: SparkSession, args: argparse.Namespace) -> str:
    if args.from_lake:
        register_store(spark, args.from_lake, args.table)
    elif not spark.catalog.tableExists(quoted(args.table)):
        raise SystemExit(
            f"There is no table {args.table}; run ingest or give --from-lake."
        )
    return args.table


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and check the staging model and the marts."""
    aliases_df = read_alias_file(spark, args.aliases)
    transform(
        spark, _resolve_source_table(spark, args), args.schema, aliases_df
    ).require_passed()


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the published models and reconcile the marts with the source table (read-only)."""
    checks_df = check_published(spark, _resolve_source_table(spark, args), args.schema)
    checks_df.orderBy("passed", "table_name").show(truncate=False)
    raise_on_failures(format_failures(checks_df))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the published marts as CSV."""
    if not args.from_store:
        export_published_marts(spark, args.schema, args.exports)
        return
    require_success_marker(spark, f"{args.from_store}/{GROWTH_MART.name}")
    mart_store = MartStore(spark, args.from_store)
    export_tables(
        spark, {mart.name: mart_store.read(mart) for mart in MARTS}, args.exports
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, transform and export."""
    refresh(
        spark,
        extract_dir=args.extracts,
        alias_file=args.aliases,
        lake_dir=args.lake,
        table=args.table,
        schema=args.schema,
        export_dir=args.exports,
        pattern=args.pattern,
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute all dashboard metrics from the exports, or list the filter options."""
    if args.choices:
        options_df = get_dashboard_filter_options(spark, args.exports, [args.lang])
        return options_df.orderBy("filter_name", "list_position")
    if args.city_names:
        city_names_df = read_city_name_file(spark, args.city_names)
    else:
        city_names_df = conform_to_schema(spark.range(0), CITY_NAMES)
    selection = Selection(args.lang, args.regions, args.years, args.top)
    metrics = dashboard(spark, args.exports, city_names_df, selection)
    return metrics.orderBy(
        "tile", metrics.row_label.try_cast("int"), "row_label", "column_label"
    )


def _relabel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill unknown regions in the lake after new aliases are added."""
    return relabel_unknown_regions(
        open_sales_lake(spark, args.lake), _load_region_lookup(spark, args), args.table
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the lake's quarterly partitions."""
    stats_df = compact(open_sales_lake(spark, args.lake), args.file_bytes)
    refresh_table(spark, args.table)
    return stats_df.orderBy("year_quarter")


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write rejected records to a quarantine table and count them by reason."""
    records_df = _extracts(spark, args).records(numbered=True)
    return write_quarantine(records_df, args.store).groupBy("reason").count()


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery, replacing the existing rows of any redelivered file."""
    extracts = _extracts(spark, args)
    table = SalesByFile(spark, args.store)
    table.reload(
        extracts.records(), _load_region_lookup(spark, args), extracts.file_names()
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload a delivery, rebuild, check and export the marts, and list the restated metrics."""
    extracts = _extracts(spark, args)
    region_lookup = _load_region_lookup(spark, args)
    publication = PublishedStore(spark, args.store).publish(
        extracts.records(),
        region_lookup,
        args.delivery,
        args.exports,
        extracts.file_names(),
    )
    raise_on_failures(publication.failures)
    return publication.changes


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a delivery into a table that holds the latest version of each sale."""
    records_df = _extracts(spark, args).records(numbered=True)
    CurrentSales(spark, args.store).upsert(
        records_df, _load_region_lookup(spark, args), args.delivery
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery to the stored sales and incrementally refresh the marts."""
    sales_df = clean_sales(
        _extracts(spark, args).records(), _load_region_lookup(spark, args)
    )
    quarters = MartStore(spark, args.store).add_delivery(sales_df, args.delivery)
    log.info("Refreshed %d quarter(s) in %s", len(quarters), args.store)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new extract files into the delivery lake."""
    lake = open_delivery_lake(spark, args.lake)
    ingest_arriving_files(
        args.extracts, args.aliases, lake, args.progress, args.every, args.pattern
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    return QUERIES[args.name](spark, args.data)


COMMANDS: dict[str, tuple[Command, str]] = {
    "inspect": (_inspect, "--extracts --pattern --output"),
    "audit": (_audit, "--extracts --pattern --output"),
    "ingest": (_ingest, "--extracts --pattern --aliases --lake --table"),
    "transform": (_transform, "--table --from-lake --aliases --schema"),
    "check": (_check, "--table --from-lake --schema"),
    "export": (_export, "--schema --from-store --exports"),
    "refresh": (
        _refresh,
        "--extracts --pattern --aliases --lake --table --schema --exports",
    ),
    "dashboard": (
        _dashboard,
        "--exports --choices --city-names --lang --regions --years --top --output",
    ),
    "relabel": (_relabel, "--lake --table --aliases --output"),
    "compact": (_compact, "--lake --table --file-bytes --output"),
    "quarantine": (_quarantine, "--extracts --pattern --store --output"),
    "reload": (_reload, "--extracts --pattern --aliases --store"),
    "publish": (
        _publish,
        "--extracts --pattern --aliases --store --delivery --exports --output",
    ),
    "upsert": (_upsert, "--extracts --pattern --aliases --store --delivery"),
    "append": (_append, "--extracts --pattern --aliases --store --delivery"),
    "watch": (_watch, "--extracts --pattern --aliases --lake --progress --every"),
    "query": (_query, "name --data --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="deedlens", description="Property-market analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on an extract, storage or data check failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedlens").setLevel(logging.INFO)
    try:
        result_df = args.command(build_session(), args)
    except (ExtractError, ChecksFailed, StorageError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=False)
        if (row_count := result_df.count()) > PREVIEW_ROWS:
            print(f"There are {row_count} rows; --output stores all of them.")
    return 0
