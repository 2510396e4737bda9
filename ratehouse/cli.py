"""Command-line interface. Each workflow step is a separate subcommand that a scheduler can call."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ratehouse.operators.quality import DataQualityError
from ratehouse.plans.bronze import load_bronze
from ratehouse.plans.config import EXPECTED_MONTHS, Config
from ratehouse.plans.gold import load_gold
from ratehouse.plans.reconciliation import compare_gold, repair_gold
from ratehouse.plans.silver import load_silver
from ratehouse.plans.stored_audit import report_layers
from ratehouse.plans.tables import GOLD, LAYERS, SILVER
from ratehouse.plans.upkeep import (
    export_silver,
    compact_small_folders,
    find_unused_folders,
)
from ratehouse.plans.views import create_pair_view, create_series_views
from ratehouse.plans.workflow import run_workflow
from ratehouse.registry import STREAM_JOBS, all_queries
from ratehouse.reports.files import validate_files
from ratehouse.session import build_session
from ratehouse.sources.datasets import SCHEMAS, read_datasets
from ratehouse.sources.raw_folders import read_raw_folders
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.runner import read_parquet_stream, start

log = logging.getLogger("ratehouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a raw folder is missing or an enforced quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(args)
    except (DataQualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(args: Namespace) -> None:
    """Run bronze, silver, gold and the audit in order."""
    run_workflow(build_session(), _build_config(args), _load_pairs(args))


def _bronze(args: Namespace) -> None:
    """Ingest records from the raw files into bronze."""
    load_bronze(build_session(), _build_config(args))


def _silver(args: Namespace) -> None:
    """Parse bronze records into typed columns and upsert them into silver."""
    load_silver(build_session(), _build_config(args))


def _gold(args: Namespace) -> None:
    """Build the monthly real rates and upsert them into gold."""
    load_gold(build_session(), _build_config(args), _load_pairs(args))


def _audit(args: Namespace) -> None:
    """Report row counts and duplicate keys per series and pair, then fail on any violation."""
    pairs_df = _load_pairs(args) if args.pairs or args.pair else None
    audit = report_layers(build_session(), _build_config(args), pairs=pairs_df)
    _write_or_show(audit.datasets, args.output)
    audit.enforce(strict=args.strict)


def _reconcile(args: Namespace) -> None:
    """Find months in gold that are missing, stale or not backed by silver data."""
    warehouse = _build_warehouse(args)
    gold_table = warehouse.table(GOLD)
    inputs = warehouse.table(SILVER).read(), _load_pairs(args), args.expected_months
    findings_df = (
        repair_gold(gold_table, *inputs)
        if args.repair
        else compare_gold(gold_table.read(), *inputs)
    )
    _write_or_show(findings_df.filter("status != 'current'").drop("due"), args.output)


def _validate(args: Namespace) -> None:
    """Validate the structure of the raw files without loading them."""
    uploads_df = read_raw_folders(build_session(), args.raw_folders, args.series)
    log.info(
        "All %d files are well formed", validate_files(uploads_df, strict=True).count()
    )


def _export(args: Namespace) -> None:
    """Export silver in the source file format to yearly backfill folders."""
    export_silver(_build_warehouse(args).table(SILVER).read(), args.output)


def _views(args: Namespace) -> None:
    """Create views for a pair and its two series."""
    warehouse = _build_warehouse(args)
    create_series_views(warehouse, args.interest)
    create_series_views(warehouse, args.inflation)
    create_pair_view(warehouse, args.pair_id, args.interest, args.inflation)


def _compact(args: Namespace) -> None:
    """Compact the small data folders that frequent loads create in each layer."""
    warehouse = _build_warehouse(args)
    for spec in LAYERS:
        compacted_partitions = compact_small_folders(
            warehouse.table(spec), args.least_folders
        )
        log.info("%s: %d partitions rewritten", spec.name, len(compacted_partitions))


def _unused(args: Namespace) -> None:
    """List data folders that are no longer referenced by any table in the schema."""
    for folder in find_unused_folders(
        _build_config(args).warehouse(build_session(), create=False)
    ):
        print(folder)


def _stream(args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    spark = build_session()
    job_class = STREAM_JOBS[args.job]
    job = job_class(
        _build_warehouse(args), *read_datasets(spark, args.data_dir, *job_class.lookups)
    )
    stream_df = read_parquet_stream(spark, args.inbox, job.source, args.files_per_batch)
    start(job, stream_df, args.progress, args.every).awaitTermination()


def _list(args: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a report, model or dry run over a folder of datasets."""
    query, options = all_queries()[args.name], {}
    if "folder" in inspect.signature(query).parameters:
        if not args.folder:
            raise SystemExit(f"{args.name} writes files; say where with --folder.")
        options["folder"] = args.folder
    _write_or_show(query(build_session(), args.data_dir, **options), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_config(args: Namespace) -> Config:
    return Config(
        **{f.name: getattr(args, f.name) for f in fields(Config) if f.name in args}
    )


def _build_warehouse(args: Namespace) -> Warehouse:
    return _build_config(args).warehouse(build_session())


def _load_pairs(args: Namespace) -> DataFrame:
    spark = build_session()
    schema = SCHEMAS["series_pairs"]
    if args.pairs:
        return spark.read.schema(schema).parquet(args.pairs)
    return spark.createDataFrame(
        [(int(pair_id), *series_names) for pair_id, *series_names in args.pair], schema
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_month_count(text: str) -> int | None:
    return None if text == "any" else int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("ratehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *option_sets: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    load_options = (_add_table_options, _add_strict_option)
    add_command(
        "run",
        _run,
        *load_options,
        _add_folder_options,
        _add_series_option,
        _add_silver_options,
        _add_gold_options,
    )
    add_command(
        "bronze", _bronze, *load_options, _add_folder_options, _add_series_option
    )
    add_command(
        "silver", _silver, *load_options, _add_series_option, _add_silver_options
    )
    add_command("gold", _gold, *load_options, _add_gold_options)
    _add_pair_options(
        add_command(
            "audit", _audit, *load_options, _add_series_option, _add_output_option
        ),
        required=False,
    )
    reconcile_parser = add_command(
        "reconcile",
        _reconcile,
        _add_table_options,
        _add_gold_options,
        _add_output_option,
    )
    reconcile_parser.add_argument(
        "--repair", action="store_true", help="upsert what is missing or stale"
    )
    add_command("validate", _validate, _add_folder_options, _add_series_option)
    add_command("export", _export, _add_table_options).add_argument(
        "output", help="folder to write to"
    )
    add_command("views", _views, _add_table_options, _add_view_options)
    compact_parser = add_command("compact", _compact, _add_table_options)
    compact_parser.add_argument(
        "--least-folders", type=int, default=8, help="default: %(default)s"
    )
    add_command("unused", _unused, _add_table_options)
    add_command("stream", _stream, _add_table_options, _add_stream_options)
    add_command("list", _list)
    add_command("query", _query, _add_query_options, _add_output_option)
    return parser


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument("--schema", required=True)
    parser.add_argument(
        "--location", help="folder for the tables' files; default: the schema's"
    )


def _add_strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of refusing bad data"
    )


def _add_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "raw_folders", nargs="+", help="folders of JSON files, or glob patterns"
    )


def _add_series_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--series",
        action="append",
        default=[],
        help="take only the series named, and require them",
    )


def _add_silver_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--latest-wins",
        action="store_true",
        help="let the newest file decide overlapping dates",
    )
    parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="write only what bronze gained from this ISO time (UTC) on",
    )


def _add_gold_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--expected-months",
        type=_parse_month_count,
        default=EXPECTED_MONTHS,
        help="the months that a pair must have, or 'any'; default: %(default)s",
    )
    _add_pair_options(parser, required=True)


def _add_pair_options(parser: ArgumentParser, *, required: bool) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--pairs", help="Parquet file or folder that lists the pairs")
    group.add_argument(
        "--pair", nargs=3, action="append", metavar=("ID", "INTEREST", "INFLATION")
    )


def _add_view_options(parser: ArgumentParser) -> None:
    parser.add_argument("pair_id", type=int)
    parser.add_argument("interest", help="the pair's daily series")
    parser.add_argument("inflation", help="the pair's monthly series")


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument("inbox", help="folder in which the files arrive")
    parser.add_argument(
        "progress", help="folder in which the stream notes how far it has come"
    )
    parser.add_argument(
        "--data-dir", default=".", help="folder with the pairs and the catalog"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--folder", help="where a query that writes files is to put them"
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result; default: show 20 rows"
    )
