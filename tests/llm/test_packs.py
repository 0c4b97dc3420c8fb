from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barhouse.llm import packs
from barhouse.llm.batches import mix_hashes
from barhouse.llm.ngrams import Tokens
from tests.llm.corpus import split_on_whitespace

NUMBERS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300))


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS | NUMBERS.map(sorted), min_size=1))
def test_pack_unpack_round_trip(columns):
    packed = packs.pack([np.array(column, np.uint64) for column in columns])
    assert [column.tolist() for column in packs.unpack(packed)] == columns


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 2**40))))
def test_sum_by_key_matches_counter(rows):
    keys, values = np.array(rows, np.uint64).reshape(-1, 2).T
    expected = Counter()
    for key, value in rows:
        expected[key] += value
    sums = zip(*packs.sum_by_key([keys, values, keys * 2], measures=1))
    assert list(sums) == [
        (key, total, key * 2) for key, total in sorted(expected.items())
    ]


def test_pack_count_and_size_stay_bounded_as_shard_count_grows():
    keys = np.sort(mix_hashes(np.arange(packs.ROWS_PER_BATCH, dtype=np.uint64)))
    few_shards_batch, many_shards_batch = (
        packs.ShardRouter(num_shards, 512).deal([keys])
        for num_shards in (10, 50_000_000)
    )
    assert (
        len(many_shards_batch) <= 512
        and many_shards_batch.nbytes < 1.1 * few_shards_batch.nbytes
    )


@pytest.mark.parametrize("fan_out", [4, 512])
def test_routes_rows_to_shards_by_key(spark, fan_out):
    router = packs.ShardRouter(37, fan_out)
    row_ids = np.arange(3000, dtype=np.uint64)
    batches = [
        router.deal(packs.sort_by_key([mix_hashes(chunk), chunk]))
        for chunk in np.split(row_ids, 6)
    ]
    routed_rows = router.deliver(
        spark.createDataFrame(pa.Table.from_batches(batches))
    ).collect()
    actual = [
        (row_id, row.shard)
        for row in routed_rows
        for row_id in packs.unpack(row.pack)[1].tolist()
    ]
    keys_df = spark.createDataFrame(
        pa.table({"key": mix_hashes(row_ids).view(np.int64)})
    )
    expected = [shard for (shard,) in keys_df.select(router.shard_of("key")).collect()]
    assert sorted(actual) == list(enumerate(expected))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([*"ab\0é \n", "a" * 7, "a" * 30])).map("".join))
)
def test_token_hashes_map_one_to_one_to_words(texts):
    tokens = Tokens(pa.array(["left out", *texts, ""]).slice(1))
    words = [word for text in texts for word in split_on_whitespace(text)]
    assert tokens.lengths.tolist() == [
        *(len(split_on_whitespace(text)) for text in texts),
        0,
    ]
    pairs = set(zip(words, tokens.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(set(tokens.hashes))
