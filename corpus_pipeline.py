"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory must contain
``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``.

Each stage consumes the previous stage's output, accepts duplicate rows and nulls in any column,
and returns an empty DataFrame for empty input. Extra columns pass through unless their names
collide with columns added by the last stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.decontamination import drop_contaminated
from barhouse.llm.exact_dedup import drop_exact_duplicates
from barhouse.llm.jaccard_join import Similarity, drop_near_duplicates
from barhouse.llm.mixing import mix_sources
from barhouse.llm.quality import drop_low_quality, trusted_documents
from barhouse.llm.queries import TRAINING_MIX, read_table
from barhouse.llm.tables import workspace
from barhouse.session import get_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using documents labelled good as the reference."""
    return drop_low_quality(
        docs, trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and all blank texts."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark n-grams. Keep blank texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and epoch in the training mix, excluding blank texts.

    Adds ``epoch``, ``n_words`` and ``truncated``, replacing any input columns with those names.
    """
    n_chars = F.when(F.col("truncated"), F.length("text")).otherwise(F.col("n_chars"))
    return mix_sources(docs, TRAINING_MIX).withColumn("n_chars", n_chars)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared scratch storage."""
    return _run_stages([stage for _, stage in STAGES], spark, sf_dir)


def _run_stages(
    stages: Sequence[Callable], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run stages in nested workspaces, freeing each stage's input once its output is stored."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, last_stage = stages
    with workspace(spark) as materialize:
        return materialize(
            last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def main(arguments: list[str] | None = None) -> None:
    """Build the training mix from a data directory and write it to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(arguments)
    run(get_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
