"""Write valid rows to the target table and rejected records to quarantine, decoding each message only once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowferry.files import Folder
from rowferry.operators.changes import DELETED_COL, POSITION_COLS
from rowferry.operators.records import REJECT_STRUCT_COLUMN
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.table import Table, compute_bucket_count

POSITION_COLUMNS = (("msg_seq", "bigint"), ("row_pos", "int"))
REJECT_COLUMNS = (
    *POSITION_COLUMNS,
    ("reason", "string"),
    ("bad_fields", "array<string>"),
    ("record", "string"),
    ("message", "struct<attributes:string,body:string>"),
)
REJECT_COLUMN_NAMES = tuple(name for name, _ in REJECT_COLUMNS)
FEED_ID_COLUMNS = (("feed_id", "bigint"),)


class RejectedRecordError(ValueError):
    """Raised in strict mode when a job encounters a malformed message or an invalid record."""


def get_quarantine_table(
    spark: SparkSession,
    target_path: str,
    leading_columns: Sequence[tuple[str, str]] = (),
) -> Table:
    """Get or create the table of rejected records and malformed messages under a job's target path.

    The table is keyed by position, so redelivered rejects are deduplicated. Deleting a row permanently
    releases the record from quarantine.
    """
    definition = TableDefinition(
        [*leading_columns, *REJECT_COLUMNS],
        merge_key=POSITION_COLS,
        order=[DELETED_COL],
    )
    return Table.create(spark, f"{target_path}/_quarantine", definition)


def quarantine_rejects(rejects_df: DataFrame, quarantine: Table) -> None:
    """Append rejected records to the quarantine table."""
    columns = (name for name, _ in quarantine.definition.columns)
    quarantine.append(rejects_df.selectExpr(*columns, f"false AS {DELETED_COL}"))


@contextmanager
def delivering(
    outcomes: DataFrame,
    table: Table,
    quarantine: Table,
    strict: bool = False,
    as_snapshot: bool = False,
) -> Iterator[DataFrame]:
    """Stage valid and rejected rows in a single write, and quarantine those with a non-null `_reject`.

    Yields the valid rows, read back from the staged files. On exit, those files are moved into the table's log,
    or rewritten as a snapshot if `as_snapshot` is set. If `strict` is set, any reject raises
    `RejectedRecordError` and nothing is committed.
    """
    spark = outcomes.sparkSession
    projected_df = table.checked(outcomes, REJECT_STRUCT_COLUMN)
    with table.folder.temporary_child() as staging_path:
        outcomes_dir = Folder(spark, f"{staging_path}/outcomes")
        flagged_df = table.clustered(
            projected_df.selectExpr(
                "*", f"{REJECT_STRUCT_COLUMN} IS NOT NULL AS _rejected"
            ),
            "_rejected",
        )
        flagged_df.write.partitionBy("_rejected").parquet(outcomes_dir.path)

        def read_partition(name: str) -> DataFrame:
            return spark.read.schema(projected_df.schema).parquet(
                *([outcomes_dir.child(name)] if outcomes_dir.has(name) else [])
            )

        if outcomes_dir.has("_rejected=true"):
            rejects_df = read_partition("_rejected=true").select(
                f"{REJECT_STRUCT_COLUMN}.*"
            )
            if strict:
                raise RejectedRecordError(
                    rejects_df.select(*POSITION_COLS, "reason", "bad_fields")
                    .first()
                    .asDict()
                )
            quarantine_rejects(rejects_df, quarantine)
        yield read_partition("_rejected=false").drop(REJECT_STRUCT_COLUMN)
        if as_snapshot:
            table.replace(
                read_partition("_rejected=false"),
                buckets=compute_bucket_count(outcomes_dir.size()),
            )
        elif outcomes_dir.has("_rejected=false"):
            table.adopt(outcomes_dir.child("_rejected=false"))


def deliver(
    outcomes: DataFrame, table: Table, quarantine: Table, **write_options: bool
) -> None:
    """Stage rows with `delivering` and commit them immediately."""
    with delivering(outcomes, table, quarantine, **write_options):
        pass
