"""Emergency-department wait-time reporting on Spark.

The exit code is 0 on success, 1 if the outputs fail their quality checks, and 2 if a path or a header is unusable.
"""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from wardclock import schema, starter_lists
from wardclock.jobs import gate, intake, refresh, upkeep
from wardclock.jobs.legacy import run_legacy_extract
from wardclock.names.aliases import key_corrections
from wardclock.plans.quality import FAIL, PASS
from wardclock.reports import bi, dashboard, preview, selection
from wardclock.session import create_session
from wardclock.sources import csv_files, fixed_width
from wardclock.sources.files import require_not_exists
from wardclock.sources.tables import read_table
from wardclock.sources.warehouse import Warehouse
from wardclock.streaming.drop_folder import start_file_ingestion

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wardclock").setLevel(logging.INFO)
    try:
        return options.run(create_session(options.master), options) or 0
    except (FileNotFoundError, FileExistsError, csv_files.MissingColumns) as error:
        print(error, file=sys.stderr)
        return 2


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Rebuild staging, star schema, mart, quality report and BI exports from an extract."""
    refresh_kwargs = {
        "source": options.source,
        "run_id": options.run_id,
        "by_month": options.by_month,
    }
    result = refresh.refresh(
        options.input,
        options.output,
        *_load_lookup_tables(spark, options),
        **refresh_kwargs,
    )
    for name, row_count in result.row_counts.items():
        print(f"{name}: {row_count} rows")
    print(f"Quality: {result.status}")
    return result.exit_code


def _merge(spark: SparkSession, options: Namespace) -> int:
    """Merge late submissions into all tables of a refresh, then check and export them again."""
    warehouse = Warehouse(spark, options.output)
    upkeep.merge_feed(
        warehouse,
        read_table(spark, options.input, schema.FEED),
        *_load_lookup_tables(spark, options),
    )
    return _check_and_export(warehouse)


def _rekey(spark: SparkSession, options: Namespace) -> int:
    """Move the stored history of misspelt and renamed hospitals to their final keys, then check and export again."""
    warehouse, (aliases, _) = Warehouse(spark, options.output), _load_lookup_tables(
        spark, options
    )
    stored_keys_df = warehouse.read(schema.DIM_HOSPITAL).selectExpr(
        "hospital_key AS hospital_name"
    )
    upkeep.rekey_hospitals(warehouse, key_corrections(stored_keys_df, aliases))
    return _check_and_export(warehouse)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load the CSV files that have arrived in a drop folder since the last time into a staging table."""
    warehouse = Warehouse(spark, options.output)
    start_file_ingestion(
        warehouse,
        options.input,
        *_load_lookup_tables(spark, options),
        every=options.every,
    ).awaitTermination()


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a fixed-width dump to headered CSV in a new folder."""
    print(
        f"Converted {intake.convert_dump(spark, options.input, require_not_exists(spark, options.output))} rows"
    )


def _legacy(spark: SparkSession, options: Namespace) -> None:
    """Run the old statistics job on a fixed-width dump, under its own rules."""
    run_legacy_extract(
        Warehouse(spark, options.output), fixed_width.read_dump(spark, options.input)
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show the dashboard's cards, trend and data table for one region and month."""
    mart_df = Warehouse(spark, options.output).read(schema.MART_TABLE)
    period_date = options.month and selection.resolve_month_label(
        mart_df, options.month
    )
    selected_df = selection.select(mart_df, options.region, period_date)
    region_filter = col("region") == options.region
    if (options.month and not period_date) or selected_df.isEmpty():
        print("Nothing was reported for this selection.")
        return
    _show(
        options,
        dashboard.kpi_text(selected_df).filter(region_filter),
        dashboard.wait_trend(mart_df)
        .filter(region_filter)
        .orderBy(desc("period_date")),
        dashboard.detail_table(mart_df, options.region, period_date).orderBy(
            "position"
        ),
    )


def _summary(spark: SparkSession, options: Namespace) -> None:
    """Show the BI headline measures, and the cards, longest waits and regions of the latest period."""
    mart_df = Warehouse(spark, options.output).read(schema.MART_TABLE)
    _show(
        options,
        bi.measures_by(mart_df),
        preview.cards(mart_df),
        preview.longest_waits(mart_df).orderBy(desc("position")),
        preview.region_breakdown(mart_df).orderBy("position"),
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the published tables."""
    Warehouse(spark, options.output).current().create_views()
    _show(options, spark.sql(options.query))


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the quality report, where each output lies, and which folders are no longer in use."""
    warehouse = Warehouse(spark, options.output)
    snapshot = warehouse.current()
    if snapshot.has(gate.REPORT):
        print(gate.read_report(snapshot))
    for name in sorted(snapshot.layouts):
        print(f"{name}: {snapshot.location(name)}")
    for folder in warehouse.unused_folders():
        print(f"unused: {folder}")


def _check_and_export(warehouse: Warehouse) -> int:
    upkeep.export_again(warehouse)
    passed = gate.has_passed(warehouse.current())
    print(f"Quality: {PASS if passed else FAIL}")
    return 0 if passed else 1


def _load_lookup_tables(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    aliases = (
        read_table(spark, options.aliases, schema.ALIASES)
        if options.aliases
        else starter_lists.aliases(spark)
    )
    labels = (
        read_table(spark, options.labels, schema.LABELS)
        if options.labels
        else starter_lists.labels(spark)
    )
    return aliases, labels


def _show(options: Namespace, *dfs: DataFrame) -> None:
    for df in dfs:
        df.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardclock", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, input_help: str | None = None
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        if input_help:
            command_parser.add_argument("input", help=input_help)
        command_parser.add_argument("output", help="the output folder")
        return command_parser

    refresh_parser = add_command(
        "refresh", _refresh, input_help="the extract: a file or a folder"
    )
    refresh_parser.add_argument(
        "--source", choices=intake.SOURCES, default="csv", help="the kind of extract"
    )
    refresh_parser.add_argument(
        "--run-id", help="lets a second try with the same id go on after staging"
    )
    refresh_parser.add_argument(
        "--by-month",
        action="store_true",
        help="store fact and mart in one folder per month",
    )
    watch_parser = add_command("watch", _watch, input_help="the drop folder")
    watch_parser.add_argument(
        "--every",
        help="keep running, and look for new files this often, like '5 minutes'",
    )
    merge_parser = add_command(
        "merge",
        _merge,
        input_help="Parquet or .csv with submission_id, submitted_at and the nine fields",
    )
    for subparser in (
        refresh_parser,
        watch_parser,
        merge_parser,
        add_command("rekey", _rekey),
    ):
        subparser.add_argument(
            "--aliases", help="Parquet or .csv with alias_key and canonical_key"
        )
        subparser.add_argument(
            "--labels", help="Parquet or .csv with indicator_code and indicator_label"
        )

    add_command("convert", _convert, input_help="the dump: a file or a folder")
    add_command("legacy", _legacy, input_help="the dump: a file or a folder")
    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--region", default=selection.ALL_REGIONS, help="by default all regions"
    )
    dashboard_parser.add_argument(
        "--month", help="like 'Jul 2026'; by default the latest"
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query", help="like 'SELECT * FROM dim_hospital'")
    for report_parser in (
        dashboard_parser,
        sql_parser,
        add_command("summary", _summary),
    ):
        report_parser.add_argument(
            "--rows", type=int, default=25, help="how many rows of each table to print"
        )
    add_command("status", _status)
    return parser
