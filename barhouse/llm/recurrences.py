"""Executor-side functions that find word windows that also occur in an earlier document.

Each occurrence is linked to the nearest earlier document (its ``witness``) rather than the first,
so no single document has to supply a heavily duplicated passage to all its duplicates. There is one
window per word, so windows and links are shuffled in compressed packs, at about ten bytes each.

No step emits more than ``FAN_OUT`` packs, so packs stay full at any corpus size. If there are more
buckets than that, each pack targets a range of buckets and is repartitioned by :func:`relay`.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash

from barhouse.llm.batches import (
    CHUNK_BYTES,
    Batches,
    TokenizedTexts,
    to_list_array,
    chunk_batches,
    mix_hashes,
    counts_to_offsets,
    ragged_index,
    run_start_mask,
    run_bounds,
    rolling_hashes,
)

PACK_SCHEMA = "bucket long, count int, pack binary"
REQUEST_SCHEMA = "doc_id long, wanted array<struct<doc_id: long, places: array<long>>>"

FAN_OUT = 4096

# `route` is a record's bucket, as an offset from the start of its pack's target range.
# `several` flags a window that occurs more than once in its document. `shift` is the window's
# position in its document minus its `place` in the witness, so it is constant within a copied span.
_ROUTE = ("route", "<u4")
_DOC_ID = ("doc_id", "<i8")
_PLACE = ("place", "<u4")
WINDOW_DTYPE = np.dtype([_ROUTE, ("hash", "<u8"), _DOC_ID, _PLACE, ("several", "u1")])
LINK_DTYPE = np.dtype(
    [_ROUTE, ("witness", "<i8"), _DOC_ID, ("several", "u1"), ("shift", "<u4"), _PLACE]
)


def first_word_position(text: bytes) -> int:
    """Return a hash-based position for the first word, to distinguish texts that share an id."""
    return xxhash.xxh32_intdigest(text) >> 1


def scatter(batches: Batches, width: int, buckets: int) -> Batches:
    """Partition the windows of ``doc_id, text`` rows into buckets by fingerprint.

    Each chunk sends a window to its bucket once, for the first document that contains it. Matches
    within the chunk are grouped under a salted fingerprint, so no passage can skew a bucket.
    """
    for chunk in chunk_batches(batches, 2 * CHUNK_BYTES):
        windows, bucket_hashes = _hash_windows(chunk, width)
        dup_idx = _shared(windows)
        occurrences = _deduplicate_per_document(windows[dup_idx])
        bucket_hashes = np.concatenate(
            [
                bucket_hashes,
                bucket_hashes[dup_idx[run_start_mask(windows["hash"][dup_idx])]],
            ]
        )
        windows = np.concatenate(
            [windows, occurrences[run_start_mask(occurrences["hash"])]]
        )
        salt = mix_hashes(windows["hash"] + windows["doc_id"].view(np.uint64)).sum()
        windows["hash"][dup_idx] = bucket_hashes[dup_idx] = mix_hashes(
            windows["hash"][dup_idx] ^ salt
        )
        windows["route"] = bucket_hashes % np.uint64(buckets)
        yield _partition_records(windows, 0, buckets)


def get_max_bucket_range(buckets: int) -> int:
    """Return the maximum number of buckets a pack targets after one pass over ``buckets``."""
    return math.ceil(buckets / FAN_OUT)


def relay(packs: pa.Table, kind: np.dtype, buckets: int) -> pa.Table:
    """Repartition packs that all target the same range of ``buckets`` into narrower ranges."""
    return pa.table(
        _partition_records(
            _unpack_bucket(packs, kind), packs["bucket"][0].as_py(), buckets
        )
    )


def link(bucket: pa.Table, buckets: int) -> pa.Table:
    """Link each window in a bucket to its witness, and partition the links by witness."""
    windows = _unpack_bucket(bucket, WINDOW_DTYPE)
    occurrences = _deduplicate_per_document(windows[_shared(windows)])
    later_idx = np.flatnonzero(~run_start_mask(occurrences["hash"]))
    later = occurrences[later_idx]
    earlier = occurrences[later_idx - 1]

    links = np.zeros(len(later), LINK_DTYPE)
    links["witness"], links["place"] = earlier["doc_id"], earlier["place"]
    links["doc_id"], links["several"] = later["doc_id"], later["several"]
    links["shift"] = later["place"] - earlier["place"]
    links = _sort_records(links)
    links["route"] = mix_hashes(links["witness"].view(np.uint64)) % np.uint64(buckets)
    return pa.table(_partition_records(links, 0, buckets))


def select_covering_windows(bucket: pa.Table, width: int) -> pa.Table:
    """For each witness, select enough window positions to cover the text later documents share."""
    links = _sort_records(_unpack_bucket(bucket, LINK_DTYPE))
    passage_key = links["place"] - np.arange(len(links))
    starts, ends = run_bounds(
        *(links[field] for field in LINK_DTYPE.names[:-1]), passage_key
    )
    is_selected = (ragged_index(ends - starts)[1] % width == 0) | (
        links["several"] == 1
    )
    is_selected[ends - 1] = True

    selected = links[is_selected]
    starts, ends = run_bounds(selected["witness"], selected["doc_id"])
    positions = to_list_array(selected["place"].astype(np.int64), ends - starts)
    requests = pa.StructArray.from_arrays(
        [selected["doc_id"][starts], positions], ["doc_id", "places"]
    )
    witness_ids = selected["witness"][starts]
    starts, ends = run_bounds(witness_ids)
    return pa.table(
        {
            "doc_id": witness_ids[starts],
            "wanted": to_list_array(requests, ends - starts),
        }
    )


def _hash_windows(chunk: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's windows and a second hash per window that determines its bucket.

    Windows collide only if both hashes match, so the collision risk does not grow with the corpus.
    """
    words = TokenizedTexts(chunk["text"])
    word_hashes = words.hashes()
    row_idx, positions = ragged_index(np.maximum(words.counts - width + 1, 0))
    window_starts = counts_to_offsets(words.counts)[row_idx] + positions
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    windows = np.zeros(len(row_idx), WINDOW_DTYPE)
    windows["hash"] = rolling_hashes(word_hashes, width)[window_starts]
    windows["doc_id"] = chunk["doc_id"].to_numpy()[row_idx]
    windows["place"] = (
        np.array([first_word_position(text) for text in texts])[row_idx] + positions
    )
    return windows, rolling_hashes(word_hashes, width, seed=1)[window_starts]


def _shared(windows: np.ndarray) -> np.ndarray:
    """Return the indices of windows with duplicate hashes, sorted by hash and then by document."""
    hashes = np.ascontiguousarray(windows["hash"])
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    dup_idx = order[~(is_first & np.roll(is_first, -1))]
    return dup_idx[
        np.lexsort(
            (windows["place"][dup_idx], windows["doc_id"][dup_idx], hashes[dup_idx])
        )
    ]


def _deduplicate_per_document(sorted_windows: np.ndarray) -> np.ndarray:
    starts, ends = run_bounds(sorted_windows["hash"], sorted_windows["doc_id"])
    deduplicated = sorted_windows[starts]
    deduplicated["several"] |= ends - starts > 1
    return deduplicated


def _sort_records(records: np.ndarray) -> np.ndarray:
    return records.take(
        np.lexsort([records[field] for field in reversed(records.dtype.names)])
    )


def _partition_records(
    records: np.ndarray, first_bucket: int, buckets: int
) -> pa.RecordBatch:
    range_size = get_max_bucket_range(buckets)
    range_ids, records["route"] = np.divmod(records["route"], np.uint32(range_size))
    order = np.argsort(range_ids.astype(np.min_scalar_type(FAN_OUT)), kind="stable")
    records, range_ids = records.take(order), range_ids[order]
    starts, ends = run_bounds(range_ids)
    packs = [_compress_records(records[start:end]) for start, end in zip(starts, ends)]
    return pa.record_batch(
        {
            "bucket": first_bucket + range_ids[starts].astype(np.int64) * range_size,
            "count": (ends - starts).astype(np.int32),
            "pack": pa.array(packs, pa.binary()),
        }
    )


def _unpack_bucket(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    packs = zip(bucket["pack"].to_pylist(), bucket["count"].to_pylist())
    return np.concatenate(
        [_decompress_records(pack, count, kind) for pack, count in packs]
    )


def _compress_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, after delta encoding and byte shuffling to produce zero runs."""
    deltas = records.copy()
    for field in records.dtype.names:
        deltas[field][1:] -= records[field][:-1]
    byte_planes = deltas.view(np.uint8).reshape(len(records), -1).T.tobytes()
    return pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_records(pack: bytes, count: int, kind: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(pack, count * kind.itemsize, "zstd"), np.uint8
    )
    records = byte_planes.reshape(-1, count).T.flatten().view(kind)
    for field in kind.names:
        records[field] = np.cumsum(records[field], dtype=kind[field])
    return records
