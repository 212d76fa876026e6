"""Command-line interface: ``python -m oddhours <job> ...``."""

import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from oddhours.functions.draws import DEFAULT_SEED
from oddhours.operators.benchmarks import SAMPLE_ROWS, generate_sample_activity
from oddhours.operators.forest import ForestSettings
from oddhours.operators.importance import select_top_features
from oddhours.operators.normalize import EPOCH_UNITS, LogFormat
from oddhours.operators.risk import DEFAULT_CONTAMINATION
from oddhours.operators.users import SUSPICIOUS_USER_LIMIT
from oddhours.plans import ingest, jobs, per_upload
from oddhours.plans.detection import Settings
from oddhours.plans.incremental import UserDayStore
from oddhours.plans.model import Model
from oddhours.schema import RISK_LEVELS
from oddhours.session import build_session
from oddhours.sources.commits import publish, read_published
from oddhours.sources.csv_files import read_csv
from oddhours.sources.scratch import materialize
from oddhours.sources.uploads import read_upload_folder
from oddhours.streaming import alerts, rollups
from oddhours.streaming.running import (
    FILES_PER_BATCH,
    read_file_stream,
    read_upload_stream,
)

Job = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        StreamingQueryException,
    ) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    print(f"Results are in {args.output}")
    return 0


def _run_demo(spark: SparkSession, args: Namespace) -> None:
    """Detect on a drawn, labelled sample table."""
    sample_df = generate_sample_activity(spark, args.rows, seed=args.seed)
    jobs.detect_activity(
        sample_df, args.output, _build_settings(args), key=["record_id"]
    )
    _show_summary(spark, args.output)


def _run_detect(spark: SparkSession, args: Namespace) -> None:
    """Score every activity record as it stands, and publish all reports."""
    settings = _build_settings(args)
    jobs.detect_activity(
        _load_records(spark, args),
        args.output,
        settings,
        key=args.key,
        log_format=_build_log_format(args),
    )
    _show_summary(spark, args.output)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Roll an event log up to one record per user and day."""
    ingest.publish_user_days(
        _read_log(spark, args), args.output, _build_log_format(args)
    )


def _run_detect_log(spark: SparkSession, args: Namespace) -> None:
    """Roll an event log up, score its user-days and publish all reports."""
    log_df = _read_log(spark, args)
    jobs.detect_log(
        log_df,
        args.output,
        _build_settings(args),
        log_format=_build_log_format(args),
        reports=jobs.ACTIVITY_REPORTS,
    )
    _show_summary(spark, args.output)


def _run_rank_users(spark: SparkSession, args: Namespace) -> None:
    """List the users who behaved most anomalously."""
    settings = _build_settings(args)
    input_df = _read_log(spark, args) if args.rollup else _load_records(spark, args)
    options = {
        "rollup": args.rollup,
        "key": args.key,
        "list_length": args.top,
        "log_format": _build_log_format(args),
    }
    jobs.rank_users(input_df, args.output, settings, **options)
    read_published(spark, f"{args.output}/top_suspicious_users").show(
        args.top, truncate=False
    )


def _run_review(spark: SparkSession, args: Namespace) -> None:
    """Publish the figures, insights, chart data and user list of a review dashboard."""
    filters = {
        "tiers": args.tiers,
        "flagged_only": args.flagged_only,
        "high_only": args.high_only,
    }
    ranked_users = jobs.review_log(
        _read_log(spark, args),
        args.output,
        _build_settings(args),
        log_format=_build_log_format(args),
        **filters,
    )
    for report in ("overview_kpis", "risk_insights"):
        read_published(spark, f"{args.output}/{report}").show(
            truncate=False, vertical=True
        )
    ranked_users.orderBy("user_rank").show(truncate=False)


def _run_detect_uploads(spark: SparkSession, args: Namespace) -> None:
    """Run a separate detection for each CSV file of a folder, whatever its header."""
    settings = _build_settings(args)
    uploads = read_upload_folder(spark, args.input)
    scored_df = per_upload.detect_each_upload(
        ingest.ingest_uploads(uploads, args.output), settings
    )
    publish(ingest.with_file_names(scored_df, uploads), f"{args.output}/scored_records")


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on past activity records and store it in the output folder."""
    settings = _build_settings(args)
    jobs.train(
        _load_records(spark, args),
        args.output,
        settings,
        key=args.key,
        log_format=_build_log_format(args),
    )


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score new activity records with a stored model."""
    jobs.score(
        _load_records(spark, args),
        args.model,
        args.output,
        log_format=_build_log_format(args),
    )


def _run_watch_activity(spark: SparkSession, args: Namespace) -> None:
    """Score activity records with a stored model as their files arrive."""
    model = Model.load(spark, args.model)
    alerts.start_scoring_stream(
        _read_input_stream(spark, args),
        model,
        args.output,
        _build_log_format(args),
        args.interval,
    ).awaitTermination()


def _run_watch_log(spark: SparkSession, args: Namespace) -> None:
    """Keep a user-day table current as the files of an event log arrive."""
    rollups.maintain_user_days(
        _read_input_stream(spark, args),
        args.output,
        _build_log_format(args),
        args.interval,
    ).awaitTermination()


def _run_watch_uploads(spark: SparkSession, args: Namespace) -> None:
    """Merge arriving CSV files of any shape into one user-day table."""
    uploads = read_upload_stream(spark, args.input, args.files_per_batch)
    rollups.merge_uploads(uploads, args.output, args.interval).awaitTermination()


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the loads of a user-day table into one, while the job that keeps it current is stopped."""
    UserDayStore(spark, args.output).compact()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="oddhours", description="Find unusual behaviour in user activity logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Job, *option_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder that holds the results"
        )
        subparser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    add_command("demo", _run_demo, _add_fit_options).add_argument(
        "--rows", type=int, default=SAMPLE_ROWS
    )
    add_command(
        "detect", _run_detect, _add_log_options, _add_key_option, _add_fit_options
    )
    add_command("ingest", _run_ingest, _add_log_options)
    add_command("detect-log", _run_detect_log, _add_log_options, _add_fit_options)
    add_command(
        "detect-uploads", _run_detect_uploads, _add_input_option, _add_fit_options
    )

    rank_parser = add_command(
        "rank-users",
        _run_rank_users,
        _add_log_options,
        _add_key_option,
        _add_fit_options,
    )
    rank_parser.add_argument(
        "--rollup",
        action=BooleanOptionalAction,
        default=True,
        help="the input is raw events",
    )
    rank_parser.add_argument(
        "--top", type=int, default=SUSPICIOUS_USER_LIMIT, help="the length of the list"
    )

    review_parser = add_command(
        "review", _run_review, _add_log_options, _add_fit_options
    )
    review_parser.add_argument(
        "--tiers", nargs="+", choices=RISK_LEVELS, default=RISK_LEVELS
    )
    review_parser.add_argument(
        "--flagged-only", action=BooleanOptionalAction, default=True
    )
    review_parser.add_argument(
        "--high-only", action="store_true", help="keep only the High users of the list"
    )

    add_command(
        "train", _run_train, _add_log_options, _add_key_option, _add_fit_options
    )
    add_command("score", _run_score, _add_log_options, _add_model_option)
    add_command(
        "watch-activity",
        _run_watch_activity,
        _add_log_options,
        _add_schema_option,
        _add_stream_options,
        _add_model_option,
    )
    add_command(
        "watch-log",
        _run_watch_log,
        _add_log_options,
        _add_schema_option,
        _add_stream_options,
    )
    add_command(
        "watch-uploads", _run_watch_uploads, _add_input_option, _add_stream_options
    )
    add_command("compact", _run_compact)
    return parser


def _add_input_option(job: ArgumentParser) -> None:
    job.add_argument("input", help="a file, folder or glob")


def _add_log_options(job: ArgumentParser) -> None:
    _add_input_option(job)
    job.add_argument(
        "--format",
        default="csv",
        help="csv (the default), parquet or any other that Spark reads",
    )
    job.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="one more Spark datetime pattern to try",
    )
    job.add_argument(
        "--epoch-unit",
        choices=EPOCH_UNITS,
        help="the unit of dates that are given as numbers",
    )
    job.add_argument(
        "--mail-log",
        action="store_true",
        help="count events as emails and attachments as files",
    )


def _add_key_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--key",
        nargs="+",
        default=[],
        help="columns that tell records apart, by canonical name",
    )


def _add_fit_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--contamination",
        type=float,
        default=DEFAULT_CONTAMINATION,
        help="expected share of anomalies",
    )
    job.add_argument(
        "--ignore-labels",
        action="store_true",
        help="learn from all records, not only normal ones",
    )
    job.add_argument("--trees", type=int, default=ForestSettings.trees)
    job.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _add_model_option(job: ArgumentParser) -> None:
    job.add_argument("--model", required=True, help="the output folder of train")


def _add_schema_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--schema",
        required=True,
        help="the files' columns, such as 'user string, date string'",
    )


def _add_stream_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--interval",
        help="how often to look, such as '1 minute'; without it, catch up and stop",
    )
    job.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        args.contamination,
        not args.ignore_labels,
        ForestSettings(trees=args.trees, seed=args.seed),
    )


def _build_log_format(args: Namespace) -> LogFormat:
    return LogFormat(
        time_formats=args.time_format,
        epoch_unit=args.epoch_unit,
        count_fallbacks=args.mail_log,
    )


def _load_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load activity records. They are read several times, so CSV input is materialized to avoid reparsing."""
    if args.format == "csv":
        return materialize(read_csv(spark, args.input, types={}))
    return spark.read.format(args.format).load(args.input)


def _read_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "csv":
        return ingest.read_log(spark, args.input)
    return spark.read.format(args.format).load(args.input)


def _read_input_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_file_stream(
        spark, args.input, args.schema, args.files_per_batch, args.format
    )


def _show_summary(spark: SparkSession, output_dir: str) -> None:
    for report in ("metrics", "key_findings"):
        read_published(spark, f"{output_dir}/{report}").show(
            truncate=False, vertical=True
        )
    select_top_features(read_published(spark, f"{output_dir}/feature_importance")).show(
        truncate=False
    )
    read_published(spark, f"{output_dir}/top_suspicious_users").show(truncate=False)
