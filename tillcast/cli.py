"""Sales series, models and forecasts from raw invoice lines."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillcast.jobs.convert import convert_to_csv, convert_to_parquet
from tillcast.jobs.dashboard import build_dashboard
from tillcast.jobs.forecast import run_forecast_job
from tillcast.jobs.inbox import load_inbox
from tillcast.jobs.incremental import FeatureTable
from tillcast.jobs.intake import Intake, read_transactions
from tillcast.jobs.refresh import refresh_revenue_model
from tillcast.jobs.saved_models import forecast_again, score_with_saved_models
from tillcast.operators.future import DEFAULT_HORIZON
from tillcast.operators.keyed import EMPTY_KEY_SCHEMA
from tillcast.operators.roles import ROLE_ALIASES, Roles
from tillcast.runtime import JOB_SETTINGS, new_scratch_path
from tillcast.sources.files import read_files, read_file_stream
from tillcast.streaming.ingest import ingest_files

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job in the session that ``spark-submit`` configured, or else in a local one."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    builder = SparkSession.builder.appName("tillcast").config(
        "spark.ui.enabled", "false"
    )
    try:
        options.run(builder.config(map=JOB_SETTINGS).getOrCreate(), options)
    except ValueError as error:
        parser.exit(1, f"tillcast: {error}\n")


def _forecast(spark: SparkSession, options: Options) -> None:
    """Clean sales lines, train both models, and write the daily table, scores and forecast."""
    metrics = run_forecast_job(
        spark,
        options.input,
        options.results,
        options.horizon,
        options.key,
        intake=_build_ingest_options(options),
        recursive=options.recursive,
        single_file=options.single_file,
    )
    metrics.show(truncate=False)


def _reforecast(spark: SparkSession, options: Options) -> None:
    """Replace the forecast of a results folder, from its saved model and metadata."""
    forecast_again(
        spark, options.results, options.horizon, _parse_key_schema(options)
    ).show()


def _score(spark: SparkSession, options: Options) -> None:
    """Score every day of another feed with saved models, into a new Parquet table."""
    lines = read_transactions(
        spark,
        options.input,
        _staging(spark),
        _build_ingest_options(options),
        options.key,
    )
    score_with_saved_models(lines, options.results, options.key).write.parquet(
        options.output
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Train again, keep the better of the new and the current revenue model, and forecast."""
    lines = read_transactions(
        spark,
        options.input,
        _staging(spark),
        _build_ingest_options(options),
        options.key,
    )
    refresh_revenue_model(lines, options.models, options.key, options.horizon).show()


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge one load of new and late sales lines into a stored feature table."""
    lines = read_transactions(
        spark,
        options.input,
        _staging(spark),
        _build_ingest_options(options),
        options.key,
    )
    table = FeatureTable(spark, options.table, lines.select(*options.key).schema)
    table.merge(options.load_id, lines)
    table.read().groupBy("merge_action").count().show()


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Write every point of the dashboard into a new Parquet table."""
    points = build_dashboard(
        spark, options.results, dict(options.upload), _parse_key_schema(options)
    )
    points.write.parquet(options.output)


def _convert(spark: SparkSession, options: Options) -> None:
    """Convert workbooks into OUTPUT/lines, listing the damaged ones in OUTPUT/unreadable."""
    files = read_files(spark, options.input)
    outputs = f"{options.output}/lines", f"{options.output}/unreadable"
    if options.to == "csv":
        converted = convert_to_csv(files, *outputs, sheet=options.sheet)
    else:
        converted = convert_to_parquet(
            files, *outputs, sheet=options.sheet, infer_types=True
        )
    converted.unreadable.show(truncate=False)


def _inbox(spark: SparkSession, options: Options) -> None:
    """Load a drop folder of CSV, Excel and Parquet files into OUTPUT/transactions."""
    load_inbox(read_files(spark, options.input), options.output).quarantine.show(
        truncate=False
    )


def _watch(spark: SparkSession, options: Options) -> None:
    """Load the files of a drop folder that earlier runs have not, and keep a ledger of them."""
    job = ingest_files(
        read_file_stream(spark, options.input), options.output, options.every
    )
    job.wait().read("ledger").groupBy("status").count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        purpose = run.__doc__
        job = commands.add_parser(name, help=purpose, description=purpose)
        job.set_defaults(run=run)
        for path in paths:
            job.add_argument(path, metavar=path.upper())
        return job

    forecast = command(_forecast, "input", "results")
    forecast.add_argument(
        "--recursive", action="store_true", help="feed forecasts into later days"
    )
    forecast.add_argument(
        "--single-file", action="store_true", help="one CSV file per table"
    )
    reforecast = command(_reforecast, "results")
    score = command(_score, "input", "results", "output")
    refresh = command(_refresh, "input", "models")
    merge = command(_merge, "input", "table")
    merge.add_argument(
        "load_id", type=int, help="a number that rises from load to load"
    )
    dashboard = command(_dashboard, "results", "output")
    _add_repeatable_option(
        dashboard,
        "--upload",
        "a CSV in place of a table",
        nargs=2,
        metavar=("TABLE", "CSV"),
    )
    convert = command(_convert, "input", "output")
    convert.add_argument("--to", choices=("parquet", "csv"), default="parquet")
    command(_inbox, "input", "output")
    watch = command(_watch, "input", "output")
    watch.add_argument(
        "--every", help="keep running and look so often, such as '5 minutes'"
    )

    for job in (forecast, reforecast, refresh):
        job.add_argument(
            "horizon", nargs="?", type=int, default=DEFAULT_HORIZON, help="days ahead"
        )
    for job in (reforecast, dashboard):
        job.add_argument(
            "--keys", help="the run's series keys, such as 'store_id bigint'"
        )
    for job in (forecast, score, refresh, merge, convert):
        job.add_argument("--sheet", help="the worksheet to read instead of the first")
    for job in (forecast, score, refresh, merge):
        _add_repeatable_option(job, "--key", "a column that names a series")
        _add_repeatable_option(
            job, "--date-format", "a further Spark datetime pattern to try"
        )
        for role in ROLE_ALIASES:
            job.add_argument(f"--{role}", metavar="COLUMN", help=f"the {role} column")
    return parser


def _add_repeatable_option(
    job: argparse.ArgumentParser, flag: str, purpose: str, **details: object
) -> None:
    job.add_argument(
        flag, action="append", default=[], help=f"{purpose}; repeatable", **details
    )


def _build_ingest_options(options: Options) -> Intake:
    roles = Roles(**{role: getattr(options, role) for role in ROLE_ALIASES})
    return Intake(sheet=options.sheet, roles=roles, extra_formats=options.date_format)


def _parse_key_schema(options: Options) -> StructType:
    return StructType.fromDDL(options.keys) if options.keys else EMPTY_KEY_SCHEMA


def _staging(spark: SparkSession) -> str:
    return new_scratch_path(spark, "staging")
