"""Job state persisted between runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barhouse.sources import files


@dataclass(frozen=True)
class Snapshot:
    """A Parquet table that is always overwritten in full, possibly with rows read from it.

    Writes alternate between two directories, and a marker file commits each version. If a write
    fails or is killed at any point, the previous version remains current.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def read(self) -> DataFrame:
        """Read the latest version, if any. The result stays valid through one ``replace`` call."""
        if not (version := self._version()):
            return files.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def replace(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the latest version."""
        version = self._version() + 1
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(version)
        )
        files.touch(self.spark, f"{self._folder(version)}/_VERSION_{version}")

    def _version(self) -> int:
        return max(
            map(int, files.iter_path_suffixes(self.spark, f"{self.path}/*/_VERSION_")),
            default=0,
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"
