"""Input datasets for the jobs. Schemas are declared explicitly, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MESSAGES_SCHEMA = "msg_seq bigint, run_id bigint, received_at timestamp, attributes string, body string"
FEED_MESSAGES_SCHEMA = "msg_seq bigint, feed_id bigint, run_id bigint, received_at timestamp, attributes string, body string"
FEED_SETTINGS_SCHEMA = (
    "feed_id bigint, target_dataset string, target_table string, optimize_mode string, "
    "alpha_conversion boolean, alpha_conversion_fields string, insert_timestamp boolean"
)
TARGET_COLUMNS_SCHEMA = (
    "target_dataset string, target_table string, column_no int, target_column string, "
    "target_type string, max_length int, num_precision int, num_scale int, is_key boolean"
)
APPEND_RESPONSES_SCHEMA = "response_id bigint, msg_seq bigint, started_at timestamp, finished_at timestamp, error_code string"
STOCK_SCHEMA = (
    "msg_seq bigint, row_pos int, mandt string, warehouse string, storage_bin string, "
    "material string, lot string, quantity decimal(31,14), uom string, stock_value decimal(15,2), "
    "pieces bigint, expires_on date, moved_at timestamp, remark string, iuuc_operation string, "
    "insert_ts timestamp"
)
STOCK_KEY = ("mandt", "warehouse", "storage_bin", "material", "lot")
STOCK_VALUES = (
    "quantity",
    "uom",
    "stock_value",
    "pieces",
    "expires_on",
    "moved_at",
    "remark",
)

SCHEMAS = {
    "order_messages": MESSAGES_SCHEMA,
    "order_reload_messages": MESSAGES_SCHEMA,
    "unit_messages": MESSAGES_SCHEMA,
    "scan_messages": MESSAGES_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "feed_settings": FEED_SETTINGS_SCHEMA,
    "target_columns": TARGET_COLUMNS_SCHEMA,
    "append_responses": APPEND_RESPONSES_SCHEMA,
    "stock_replica": STOCK_SCHEMA,
    "stock_changes": STOCK_SCHEMA,
}

PORTION_BYTES = 64 * 1024**3

# By default, a stream silently skips files over a week older than the newest one, which would drop backfills.
_UNLIMITED_FILE_AGE = "365000d"
# Spark's JSON defaults truncate timestamps to milliseconds and reject very long message bodies.
_JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_READ_OPTIONS = {
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Source:
    """A file source that supports batch and streaming reads.

    Attributes:
        path: The source directory. Batch reads also accept a single file.
        schema: The schema as a DDL string.
        format: `parquet`, `json` (JSON Lines) or any other Spark file format.
        files_per_portion: Maximum files per micro-batch. If unset, micro-batches are limited by `PORTION_BYTES`.
    """

    path: str
    schema: str = MESSAGES_SCHEMA
    format: str = "parquet"
    files_per_portion: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the existing files as a batch DataFrame."""
        return spark.read.load(
            self.path, self.format, self.schema, **self._read_options()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files as they arrive, regardless of their modification time."""
        options = self._read_options() | {"maxFileAge": _UNLIMITED_FILE_AGE}
        if self.files_per_portion:
            options["maxFilesPerTrigger"] = str(self.files_per_portion)
        else:
            options["maxBytesPerTrigger"] = str(PORTION_BYTES)
        return spark.readStream.load(self.path, self.format, self.schema, **options)

    def land(self, df: DataFrame) -> None:
        """Append `df` to the source directory as new files that round-trip losslessly."""
        options = _JSON_WRITE_OPTIONS if self.format == "json" else {}
        df.write.save(self.path, self.format, "append", **options)

    def _read_options(self) -> dict[str, str]:
        return dict(_JSON_READ_OPTIONS) if self.format == "json" else {}


def get_dataset_source(data_dir: str, name: str) -> Source:
    """Return the source for a dataset in `SCHEMAS`, stored at `<data_dir>/<name>.parquet`."""
    return Source(f"{str(data_dir).rstrip('/')}/{name}.parquet", SCHEMAS[name])


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from `data_dir`."""
    return get_dataset_source(data_dir, name).read(spark)


def read_log_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the multi-feed message log and the feed settings."""
    return read_dataset(spark, data_dir, "feed_messages"), read_dataset(
        spark, data_dir, "feed_settings"
    )


def read_log_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the multi-feed message log and the responses to its write attempts."""
    return read_dataset(spark, data_dir, "feed_messages"), read_dataset(
        spark, data_dir, "append_responses"
    )
