"""Replicate ERP change data into typed analytics tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry import plans, streaming
from rowferry.options import Mode, Options
from rowferry.plans import feeds, replication, serving, transform
from rowferry.plans.export import RequestWriter
from rowferry.plans.takeover import Takeover
from rowferry.session import build_session
from rowferry.sinks.table import Table
from rowferry.sinks.warehouse import Warehouse
from rowferry.sources.datasets import (
    APPEND_RESPONSES_SCHEMA,
    FEED_MESSAGES_SCHEMA,
    FEED_SETTINGS_SCHEMA,
    MESSAGES_SCHEMA,
    TARGET_COLUMNS_SCHEMA,
    Source,
)
from rowferry.streaming.replication import (
    replicate_feeds_stream,
    replicate_stream,
    transform_stream,
    write_requests_stream,
)

Job = Callable[[SparkSession, str], DataFrame]


def dataset_jobs() -> dict[str, Job]:
    """The jobs that need nothing but a session and a folder of datasets, by name."""
    jobs = {}
    for package in (plans, streaming):
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(found.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if not name.startswith("_") and _is_dataset_job(job)
            }
    return jobs


def _is_dataset_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _build_options(args: argparse.Namespace) -> Options:
    return Options(
        mode=args.mode,
        alpha_conversion=args.alpha_conversion,
        alpha_fields=tuple(args.alpha_field),
        insert_timestamp=args.insert_timestamp,
        cleanse=args.cleanse,
        keep_fractions=args.keep_fractions,
    )


def _read_log_and_settings(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return Source(args.source, FEED_MESSAGES_SCHEMA, args.format).read(spark), Source(
        args.settings, FEED_SETTINGS_SCHEMA
    ).read(spark)


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replicate one feed into a typed table."""
    source = Source(args.source, MESSAGES_SCHEMA, args.format, args.files_per_portion)
    if args.stream or args.every:
        replicate_stream(
            spark,
            source,
            args.target,
            _build_options(args),
            args.every,
            strict=args.strict,
        ).awaitTermination()
    else:
        replication.replicate(
            spark, source, args.target, _build_options(args), strict=args.strict
        )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a table from a feed's initial load alone."""
    replication.load_initial(
        spark,
        Source(args.source, MESSAGES_SCHEMA, args.format),
        args.target,
        _build_options(args),
    )


def _resync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a table from a new full load and the changes since."""
    source, reload = (
        Source(path, MESSAGES_SCHEMA, args.format)
        for path in (args.source, args.reload)
    )
    replication.resync(spark, source, reload, args.target, _build_options(args))


def _write_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode one feed as protobuf write requests."""
    source = Source(args.source, MESSAGES_SCHEMA, args.format, args.files_per_portion)
    writer = RequestWriter.prepare(
        spark,
        source,
        args.target,
        _build_options(args),
        exact_decimals=args.exact_decimals,
    )
    if args.stream or args.every:
        write_requests_stream(writer, source, args.every).awaitTermination()
    else:
        writer.write(source.read(spark))


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the missing table of every configured feed."""
    existing = (
        Source(args.existing, TARGET_COLUMNS_SCHEMA).read(spark)
        if args.existing
        else None
    )
    return feeds.create_tables(
        *_read_log_and_settings(spark, args), args.target, existing
    )


def _replicate_feeds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replicate every configured feed of a mixed log."""
    messages, settings = _read_log_and_settings(spark, args)
    tables = Warehouse(messages, settings, args.target)
    if args.stream or args.every:
        source = Source(
            args.source, FEED_MESSAGES_SCHEMA, args.format, args.files_per_portion
        )
        replicate_feeds_stream(tables, source, args.every).awaitTermination()
    else:
        tables.apply(messages)
    return tables.report.read()


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a mixed log into cleansed messages."""
    messages, settings = _read_log_and_settings(spark, args)
    if args.stream or args.every:
        source = Source(
            args.source, FEED_MESSAGES_SCHEMA, args.format, args.files_per_portion
        )
        transform_stream(source, settings, args.target, args.every).awaitTermination()
    else:
        transform.transform(messages, settings, args.target)


def _write_cleansed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replicate the output of transform, by what its messages say."""
    return transform.write_cleansed(
        Table.open(spark, args.source).read(), args.target
    ).report.read()


def _take_over(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write feeds into fitting catalog tables that someone else created."""
    messages, settings = _read_log_and_settings(spark, args)
    return Takeover(
        messages, settings, Source(args.existing, TARGET_COLUMNS_SCHEMA).read(spark)
    ).apply(messages, args.target)


def _resend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the messages that no attempt has written, and list the repaired rows."""
    messages, settings = _read_log_and_settings(spark, args)
    responses = Source(args.responses, APPEND_RESPONSES_SCHEMA).read(spark)
    return feeds.resend_unwritten(
        Warehouse(messages, settings, args.target), messages, responses
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the configured feeds' replicas in the catalog, for plain SQL."""
    print(
        *serving.publish(
            Source(args.settings, FEED_SETTINGS_SCHEMA).read(spark), args.target
        ),
        sep="\n",
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a table's log into its snapshot and list the folders it no longer needs."""
    table = Table.open(spark, args.target)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table's current rows."""
    return Table.open(spark, args.target).read()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of datasets."""
    return dataset_jobs()[args.job](spark, args.data_dir)


def _parser() -> argparse.ArgumentParser:
    switch = argparse.BooleanOptionalAction
    common, messages, options, live = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "--cores",
        type=int,
        help="run on this many local threads, not through spark-submit",
    )
    common.add_argument(
        "--output",
        help="write the rows that a command reports to this new Parquet folder",
    )
    messages.add_argument(
        "--format", default="parquet", help="of the message files: parquet or json"
    )
    options.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.PASSTHROUGH
    )
    options.add_argument(
        "--alpha-conversion", action=switch, default=True, help="strip leading zeros"
    )
    options.add_argument(
        "--alpha-field",
        action="append",
        default=[],
        help="a further field to strip; repeatable",
    )
    options.add_argument(
        "--insert-timestamp", action="store_true", help="add the processing time"
    )
    options.add_argument(
        "--cleanse", action=switch, default=True, help="run the cleansing stage"
    )
    options.add_argument(
        "--keep-fractions",
        action="store_true",
        help="keep the microseconds of timestamps",
    )
    live.add_argument(
        "--stream",
        action="store_true",
        help="take only the files that are new since the last run",
    )
    live.add_argument(
        "--every",
        help="keep running, and look for new files at an interval such as '1 minute'",
    )
    live.add_argument("--files-per-portion", type=int)

    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, paths: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            parents=[common, *parents],
        )
        added.set_defaults(action=action)
        for path in paths.split():
            added.add_argument(path)
        return added

    replicate = command(_replicate, "source target", messages, options, live)
    replicate.add_argument(
        "--strict",
        action="store_true",
        help="fail at a reject instead of quarantining it",
    )
    command(_load, "source target", messages, options)
    command(_resync, "source reload target", messages, options)
    requests = command(_write_requests, "source target", messages, options, live)
    requests.add_argument(
        "--exact-decimals",
        action="store_true",
        help="send decimals as text, not as floats",
    )
    create = command(_create_tables, "source settings target", messages)
    create.add_argument(
        "--existing", help="a column listing of tables that exist elsewhere"
    )
    command(_replicate_feeds, "source settings target", messages, live)
    command(_transform, "source settings target", messages, live)
    command(_write_cleansed, "source target")
    command(_take_over, "source settings existing target", messages)
    command(_resend, "source settings responses target", messages)
    command(_publish, "settings target")
    command(_compact, "target")
    command(_show, "target")
    jobs = dataset_jobs()
    run = command(_run, "")
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir")
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name:29}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    args = _parser().parse_args(arguments)
    rows = args.action(spark or build_session(args.cores), args)
    if rows is None:
        return
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(50, truncate=40)
