import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry.llm.warc_reader import CorruptArchiveError, read_archives
from rowferry.llm.warc_writer import resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload, version="1.0"):
    """Build a synthetic WARC record as a third-party tool might write it."""
    fields = [
        "warc-type:  resource ",
        "X-Note: two",
        "\tlines",
        f"content-length: {len(payload)}",
    ]
    header = "\r\n".join([f"WARC/{version}", *fields, "\r\n"])
    return header.encode() + payload + b"\r\n\r\n"


# Payloads that resemble WARC records: consecutive records, one that ends with its enclosing record,
# and one with an oversized Content-Length.
DECOYS = [
    record(b"decoy") * 40,
    record(b"decoy")[:-4],
    b"WARC/1.1\r\nContent-Length: 999999999999999999\r\n\r\n",
]


@pytest.mark.parametrize(
    ("compressed", "range_bytes"), [(False, 1 << 20), (False, 700), (True, 1500)]
)
def test_payloads_round_trip_without_parsing_embedded_records(
    spark, tmp_path, compressed, range_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(payload.decode() for payload in DECOYS),
        generate_prose(1, 2000),
    ]
    urls = [
        None,
        "http://example.org/é\r\nWARC-Type: revisit",
        *["http://example.org/" + "x" * 5000] * len(texts),
    ]
    pages_df = spark.createDataFrame(
        zip(range(len(texts)), urls, texts), PAGES_SCHEMA
    ).coalesce(2)
    write_archives(pages_df, str(tmp_path / "the archives"), compressed=compressed)
    rows = read_archives(spark, str(tmp_path / "the archives"), range_bytes).collect()
    actual = sorted(
        (int(row.fields["warc-page-id"]), row.fields["warc-type"], row.payload.decode())
        for row in rows
    )
    assert actual == [
        (page_id, "response", text or "") for page_id, text in enumerate(texts)
    ]


def test_reads_third_party_archives_across_split_boundaries(spark, tmp_path):
    payloads = [b"", *DECOYS, gzip.compress(record(b"nested")), bytes(range(256))]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(payload), 0) for payload in payloads)
    )
    (tmp_path / "empty.warc").touch()
    rows = (
        read_archives(spark, str(tmp_path), range_bytes=37)
        .orderBy("file", "offset")
        .collect()
    )
    assert [bytes(row.payload) for row in rows] == payloads * 2
    assert {(row.fields["warc-type"], row.fields["x-note"]) for row in rows} == {
        ("resource", "two lines")
    }


@pytest.mark.parametrize(
    "content",
    [record(b"a") + record(b"b")[:-9], record(b"a") + b"?" + record(b"b"), b"junk"],
)
def test_read_raises_on_corrupt_archive(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="damaged.warc"):
        read_archives(spark, str(tmp_path))


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, either_join
):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        *((page_id, large_html) for page_id in [*range(50), 49, None]),
        (50, small_html),
        (51, small_html),
        (52, None),
        (53, ""),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, None, html) for page_id, html in pages], PAGES_SCHEMA
    )
    write_archives(
        pages_df.withColumns({"digest": F.lit(1), "original": F.lit(1)}),
        str(tmp_path / "archives"),
    )
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (("revisit", 49) if page_id in range(49) else ("response", None))
        for page_id, html in pages
        for payload in [(html or "").encode()]
    ]
    assert Counter(
        resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).collect()
    ) == Counter(expected)


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
