"""Read and write watchlists as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barhouse.schemas import WATCHLIST

# RFC 4180 quoting with no trimming, so entries round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is set to something else.
_NULL_MARKER = "\uffff<null>"


def write_watchlist_csv(watchlist_df: DataFrame, folder: str) -> None:
    """Export watchlist entries to a new directory. Each file may contain multiple lists."""
    watchlist_df.select(*WATCHLIST.names).write.options(**_CSV_OPTIONS).csv(folder)


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``list_id, tickers`` from a CSV file or a folder of files with the same header.

    The header must name a ``tickers`` column. Without a ``list_id`` column each file is one
    list, identified by a hash of its path. Any other column is ignored.
    """
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": _NULL_MARKER}
    header = spark.read.options(**options).csv(path).columns
    if "tickers" not in header:
        raise ValueError(
            f"The watchlist at {path} has no 'tickers' column, only {header}."
        )

    column_types = {field.name: field.dataType for field in WATCHLIST}
    schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    watchlist_df = (
        spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)
    )
    if "list_id" not in header:
        watchlist_df = watchlist_df.withColumn(
            "list_id", F.xxhash64("_metadata.file_path")
        )
    return watchlist_df.select(*WATCHLIST.names)
