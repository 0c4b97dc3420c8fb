"""Incremental hashing of texts that are split into chunks, as they may not fit in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.batches import Batches
from barhouse.llm.text import null_to_empty


def cumulative_sha256(
    chunks: DataFrame, key: str, order: str, texts: Sequence[str], separator: str = ""
) -> DataFrame:
    """Replace each column in ``texts`` with a running hex SHA-256 of its joined chunks per key.

    A key's last chunk therefore has the digest of the whole text. Null chunks are skipped.

    Partial SHA-256 digests cannot be merged, so one task streams all of a key's chunks. A chunk
    flagged ``is_whole`` is the only one for its key, and is hashed before the shuffle.
    """
    prehashed = {
        name: F.when(F.col("is_whole"), F.sha2(null_to_empty(name), 256)).otherwise(
            F.col(name)
        )
        for name in texts
    }
    sorted_chunks = (
        chunks.withColumns(prehashed).repartition(key).sortWithinPartitions(key, order)
    )
    hash_partition = partial(
        _hash_parts, key=key, texts=texts, separator=separator.encode()
    )
    return sorted_chunks.mapInArrow(hash_partition, sorted_chunks.schema)


class _RunningDigest:
    def __init__(self, separator: bytes) -> None:
        self._separator = separator
        self._start(None)

    def _start(self, key: object) -> None:
        self._key, self._digest, self._gap = key, hashlib.sha256(), b""

    def add(self, key: object, chunk: str | None) -> str:
        if key != self._key:
            self._start(key)
        if chunk is not None:
            self._digest.update(self._gap + chunk.encode())
            self._gap = self._separator
        return self._digest.hexdigest()


def _hash_parts(
    batches: Batches, key: str, texts: Sequence[str], separator: bytes
) -> Batches:
    hashers = {name: _RunningDigest(separator) for name in texts}
    for batch in batches:
        keys = batch[key].to_pylist()
        hashed_flags = batch["is_whole"].to_pylist()
        for name, hasher in hashers.items():
            rows = zip(keys, hashed_flags, batch[name].to_pylist())
            digests = [
                chunk if is_hashed else hasher.add(k, chunk)
                for k, is_hashed, chunk in rows
            ]
            column_index = batch.schema.get_field_index(name)
            batch = batch.set_column(column_index, name, pa.array(digests, pa.string()))
        yield batch
