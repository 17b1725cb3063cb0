"""Write web pages to WARC 1.1 archives, deduplicating identical payloads."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.llm import storage
from rowferry.llm.arrays import flatten_string_bytes
from rowferry.llm.tasks import ship_library
from rowferry.operators.skew import skew_aware_join
from rowferry.workspace import stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compressed: bool = False,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of `page_id`, `url` and `html`, with one file per partition.

    Among pages with the same payload, the one with the largest ID is written as a response and the rest as revisits.
    Rows with that same ID or a null ID are also responses. A null `html` becomes an empty payload, and a null
    `url` becomes `about:blank`. The ID is stored in the `WARC-Page-ID` field; other columns are ignored.

    Args:
        pages_df: The pages to archive. This DataFrame is scanned twice.
        output_dir: The output directory, which must not already exist.
        min_revisit_bytes: Minimum payload size to deduplicate. A revisit would save little on smaller payloads.
        compressed: Whether to compress each record as a separate gzip member.
        captured_at: The capture timestamp of the records. Defaults to the current time.
    """
    spark = pages_df.sparkSession
    target = Folder(spark, output_dir)
    if target.has(""):
        raise FileExistsError(output_dir)
    uri = target.uri
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    duplicates = payloads_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("copy")
    ).filter("original != copy")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = skew_aware_join(
        payloads_df, stage(duplicates.drop("copy")), ["digest"], ["page_id"]
    ).select(_serialize_record(warc_date).alias("record"))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_uri = (
            f"{uri}/part-{TaskContext.get().partitionId():06}.warc{'.gz' * compressed}"
        )
        with storage.writing(file_uri) as file:
            for batch in batches:
                if compressed:
                    file.writelines(
                        gzip.compress(record.as_buffer(), 6, mtime=0)
                        for record in batch["record"]
                    )
                else:
                    file.write(flatten_string_bytes(batch["record"])[0])
        yield pa.record_batch({"file": [file_uri]})

    ship_library(spark)
    records_df.mapInArrow(write_partition, "file string").count()
    target.create("_SUCCESS", b"")


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Resolve revisits in the output of `read_archives` and compute page metadata from the payloads actually read.

    Returns `page_id`, `record_type`, the `payload_bytes` and SHA-1 `payload_digest` of the full payload, and
    `refers_to`, the page a revisit references. The last three are null if a revisit's response is not in the input.
    """
    metadata_df = records_df.filter(
        "fields['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "try_cast(fields['warc-page-id'] AS bigint) AS page_id",
        "fields['warc-type'] AS record_type",
        "fields[IF(fields['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
        "CAST(length(payload) AS bigint) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    metadata_df = stage(metadata_df).rows
    responses_df = metadata_df.filter("record_type = 'response'")
    revisits_df = metadata_df.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    referenced_df = responses_df.join(
        revisits_df.select("response_id").distinct(), "response_id", "left_semi"
    )
    referenced_df = (
        referenced_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response_id"])
    )
    resolved_df = skew_aware_join(
        revisits_df, stage(referenced_df), ["response_id"], ["page_id"]
    )
    pages_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _serialize_record(warc_date: str) -> Column:
    """Serialize a page as a WARC record, using its `payload`, the payload's `digest` and the `original` page ID."""
    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = _header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", warc_date)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _header("WARC/1.1", warc_fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def _header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header from the start line, one line per non-null field and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page_id_col: str, warc_date: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and task retries produce the same IDs."""
    hex_digest = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest", F.lit(warc_date))
    )
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
