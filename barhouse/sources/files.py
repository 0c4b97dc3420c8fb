"""Helpers for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob pattern, fetching them lazily from the JVM."""
    fs, hadoop_path = locate(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def iter_path_suffixes(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield the rest of the file name for each path that starts with ``prefix``."""
    prefix_len = len(posixpath.basename(prefix))
    return (
        posixpath.basename(path)[prefix_len:]
        for path in glob_paths(spark, f"{prefix}*")
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    fs, source_path = locate(spark, source)
    if exists(spark, target) or not fs.rename(source_path, locate(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}.")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder)


def write_empty(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Overwrite a Parquet table or partition with a single empty file.

    The file is named as part of bucket 0, since a bucketed scan rejects files without a bucket ID.
    """
    writer = create_empty_df(spark, schema).write.option(
        "mapreduce.output.basename", "part_00000.empty"
    )
    writer.mode("overwrite").parquet(folder)
