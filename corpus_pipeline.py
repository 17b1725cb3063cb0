"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory. Its result is checkpointed as Parquet to
shared storage, so losing an executor only recomputes part of the current stage. When run as a script, it saves each
stage's documents and the final sequences to an output directory, and resumes an interrupted run where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.llm import jaccard_join, jobs, packing, pii, quality
from rowferry.session import build_session
from rowferry.workspace import stage

_ORIGIN = "_corpus"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, using quality rules whose weights are fitted on these documents."""
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, using a classifier trained on the corpus's labelled documents."""
    return jobs.train_toxicity_model(spark, sf_dir).keep_harmless(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain or obfuscated PII with its entity type and recompute `n_chars`."""
    return pii.redact(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a training sequence."""
    return jobs.build_sequence_plan(docs)


def assemble_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents like `pack_sequences`, but return one row per sequence with its token IDs."""
    return packing.assemble(jobs.build_sequence_plan(docs, with_ids=True))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return each chunk's position in its sequence."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir)).rows
    return docs


def prepare(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's documents to a subdirectory named after it, and the training sequences to `sequences`.

    A subdirectory appears only once it is complete, and existing ones are not recomputed, so use a new output
    directory whenever the corpus changes. Returns a DataFrame for each subdirectory, in stage order.

    Raises:
        ValueError: The output directory contains files that are not from a run on this corpus directory.
    """
    docs = jobs.read_table(spark, corpus_dir, "documents")
    output = Folder(spark, output_dir)
    corpus_path = Folder(spark, corpus_dir).qualified
    if not output.has(_ORIGIN) and all(
        name.startswith(("_", ".")) for name in output.names()
    ):
        output.create_text(_ORIGIN, corpus_path)
    if not output.has(_ORIGIN) or output.read_text(_ORIGIN) != corpus_path:
        raise ValueError(
            f"{output_dir} holds files that were not made from {corpus_dir}"
        )
    results = {}
    for name, stage_fn in [*STAGES[:-1], ("sequences", assemble_sequences)]:
        if not output.has(name):
            with output.temporary_child() as temp_dir:
                stage_fn(spark, docs, corpus_dir).write.parquet(f"{temp_dir}/rows")
                output.move_in(f"{temp_dir}/rows", name)
        docs = results[name] = spark.read.parquet(output.child(name))
    return results


def main() -> None:
    """Run `prepare` on a corpus and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder, or that of an interrupted run"
    )
    parser.add_argument(
        "--cores", type=int, help="run on so many local threads instead of a cluster"
    )
    args = parser.parse_args()
    for name, df in prepare(
        build_session(args.cores), args.corpus_dir, args.output_dir
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
