"""Apply one corpus operator, with production settings, to the tables in a corpus directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowferry.llm import jobs
from rowferry.session import build_session

JOBS = (
    jobs.bpe_round_trip,
    jobs.personal_data,
    jobs.quality_verdicts,
    jobs.packed_sequences,
    jobs.stated_licenses,
    jobs.document_sketches,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.archived_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and write or show its result."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m rowferry.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:23}{job.__doc__.splitlines()[0]}"
            for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    parser.add_argument(
        "--cores", type=int, help="run on so many local threads instead of a cluster"
    )
    args = parser.parse_args(argv)
    result_df = jobs_by_name[args.job](
        spark or build_session(args.cores), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)


if __name__ == "__main__":
    main()
