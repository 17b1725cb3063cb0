"""Jobs that run the operators with production settings on the tables in a corpus directory.

The directory contains `documents.parquet`, `labels.parquet` for a subset of the documents, and raw `pages.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm import bpe, fingerprints, licenses, packing, pii, quality
from rowferry.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from rowferry.llm.language_model import LanguageModel
from rowferry.llm.toxicity import ToxicityModel
from rowferry.llm.warc_reader import read_archives
from rowferry.llm.warc_writer import resolve_revisits, write_archives
from rowferry.workspace import make_unique_path, stage

LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out(num_buckets: int) -> Column:
    """Flag about 1 in `num_buckets` documents as held out from training, based only on a hash of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets == 0


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and audit checksums of the ids and decoded text."""
    tokenizer = bpe.Tokenizer.load(LOSSLESS_TOKENIZER)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "ids"
    )
    return bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all PII spans, obfuscated or not."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detections = pii.detect_pii(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "plain", F.expr("filter(spans, s -> NOT s.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(plain, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}"
            for kind in pii.DETECTORS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "CAST(size(spans) - size(plain) AS bigint) AS n_disguised",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and probability of being high quality."""
    signals = stage(
        quality.with_signals(read_table(spark, data_dir, "documents")).select(
            "doc_id", "signals"
        )
    )
    count_cols = (
        f"signals.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return quality.judge(signals.rows).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def build_sequence_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences, optionally with its token `ids`."""
    tokenizer = bpe.Tokenizer.load(TRAINING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT, with_ids
    )
    return packing.pack_sequences(chunks, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_sequence_plan` on all documents."""
    return build_sequence_plan(read_table(spark, data_dir, "documents"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match by Dice score (the first on ties) and a summary of all matches."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    best_match = F.expr(
        "get(filter(licenses, found -> found.dice = array_max(licenses.dice)), 0)"
    )
    return scanned.withColumn("best", best_match).selectExpr(
        "doc_id",
        "best.*",
        "CAST(size(licenses) AS bigint) AS n_statements",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS all_licenses",
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating its overlap with other documents or entire corpora."""
    return fingerprints.with_sketch(read_table(spark, data_dir, "documents")).select(
        "doc_id", "sketch"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, holding out 20%."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a 10% holdout and return each document's log10 probability and perplexity."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out(10)))
    return model.score(docs).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record for each page."""
    archive_dir = make_unique_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))
