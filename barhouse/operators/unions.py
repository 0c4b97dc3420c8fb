"""A union that preserves partitioning by ticker."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame


def union_by_ticker(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    If all inputs are bucketed identically by ticker, so is the result. Spark loses track of this
    once a filter or join makes ``ticker`` non-nullable in an input, unless the column is a new
    attribute. Attaching unique metadata forces a new attribute.
    """
    tagged_dfs = (df.withMetadata("ticker", {"part": uuid.uuid4().hex}) for df in dfs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
