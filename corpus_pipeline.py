"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the full output of the previous stage, and the input table directory.
Every stage preserves its input columns regardless of their names, and the last one adds ``shard`` and ``slot``.
Every stage processes text without truncation, accepts nulls in any column, and returns no rows for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heatledger.llm.decontamination import decontaminate
from heatledger.llm.mixing import sample_mixture
from heatledger.llm.near_duplicates import drop_near_duplicates
from heatledger.llm.quality import drop_low_quality
from heatledger.llm.queries import N_SHARDS, read_table, build_training_mixture
from heatledger.llm.sharding import assign_shards, repartition_for_write, write_shards
from heatledger.session import build_session
from heatledger.sources.scratch import intermediate_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null or empty text counts as too short. Rows with a null source are evaluated individually, and duplicate rows
    get the same result.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Documents with no words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Documents with no words are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics.

    A null source or language is its own category. Documents with no words are dropped, and duplicate rows get the
    same sampling decision.
    """
    return sample_mixture(docs, build_training_mixture())


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to stratified shards that each match the overall mixture.

    Every row gets its own slot, including duplicates and rows with no text. A null source counts as a separate source.
    """
    return repartition_for_write(assign_shards(docs, N_SHARDS))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with intermediate_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session("corpus pipeline"), args.source), args.output)


if __name__ == "__main__":
    main()
