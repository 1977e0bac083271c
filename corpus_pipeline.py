"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
written as Parquet before the next one starts. ``sf_dir`` is the directory with the tables ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve their input columns, including extra
ones. Every stage handles texts of any length without truncation, and empty input yields empty output.

    spark-submit corpus_pipeline.py tables/ corpus/
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm import decontamination, jaccard, quality, sharding
from ratioquant.llm.queries import (
    TRAINING_HASH_RING,
    train_production_quality_model,
    plan_training_mix,
)
from ratioquant.session import build_session, stage
from ratioquant.sources.store import Store
from ratioquant.sources.tables import read_table, read_tables, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier rejects, as well as null and empty texts. Rows are scored independently.

    The classifier is trained on the labelled documents in ``sf_dir``, so ``docs`` need not contain any of them.
    """
    return quality.filter_by_quality(
        docs,
        train_production_quality_model(
            *read_tables(spark, sf_dir, "documents", "labels")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with the same id are deduplicated. Rows without an id or without words never match another row.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage at any position. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, returning one row per contiguous document span in each epoch.

    Null is treated as a separate source. Rows without an id or without words are excluded.
    """
    mixed = plan_training_mix(docs).documents()
    return (
        mixed.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including duplicate and incomplete ones.

    Shard sizes differ by at most one row. The rows of a document are assigned independently, so that
    its epochs are not read consecutively.
    """
    return sharding.assign_shards(docs, TRAINING_HASH_RING, scatter_repeats=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing their outputs to the session's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def write_corpus(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Like ``run``, but checkpoint each stage in ``output`` and return the path of the shards.

    Rerunning with the same ``output`` resumes after the last completed stage, so new input needs a new directory.
    """
    store = Store(spark, output)
    path = f"{sf_dir}/documents.parquet"
    for version, (name, stage_fn) in enumerate(STAGES):
        if not store.folder(version):
            write_fn = sharding.write_shards if stage_fn is shard else write_table
            with store.commit() as folder:
                write_fn(
                    stage_fn(spark, spark.read.parquet(path), sf_dir),
                    f"{folder}/{name}",
                )
        path = f"{store.folder(version)}/{name}"
    return path


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; a stopped run goes on from there",
    )
    args = parser.parse_args(argv)
    print(
        write_corpus(
            SparkSession.getActiveSession() or build_session(), args.tables, args.output
        )
    )


if __name__ == "__main__":
    main()
