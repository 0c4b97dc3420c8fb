import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barhouse.schemas import WATCHLIST
from barhouse.sources.scratch import new_scratch_path
from barhouse.sources.watchlist_csv import read_watchlist_csv, write_watchlist_csv
from tests.support import make_df, collect_sorted_tuples

SPECIAL_CHAR_TEXT = st.text("aＺ ,\"'\\#\t\r\n\0\ufeff\u2028", max_size=6)
EDGE_CASE_VALUES = [
    "tickers",
    "list_id,tickers",
    "",
    None,
    " ",
    "N/A",
    "null",
    '""',
    "a\r\nb",
]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | SPECIAL_CHAR_TEXT, min_size=150, max_size=150))
@example([*EDGE_CASE_VALUES, "x" * 100_000])
def test_csv_round_trip_preserves_entries(spark, entries):
    rows = list(enumerate(entries))
    csv_dir = new_scratch_path(spark, "watchlist")
    write_watchlist_csv(make_df(rows, WATCHLIST), csv_dir)
    assert collect_sorted_tuples(read_watchlist_csv(spark, csv_dir)) == rows


def test_each_manually_maintained_file_gets_its_own_list_id(spark, tmp_path):
    (tmp_path / "growth.csv").write_bytes(b"tickers,note\r\nAAA,new\r\nBBB,\r\n")
    (tmp_path / "value.csv").write_bytes(b"tickers,note\nAAA,old\n")
    watchlist_df = read_watchlist_csv(spark, str(tmp_path))
    assert collect_sorted_tuples(watchlist_df, "tickers") == [
        ("AAA",),
        ("AAA",),
        ("BBB",),
    ]
    assert watchlist_df.select("list_id").distinct().count() == 2


def test_read_raises_on_missing_tickers_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("symbol\nAAA\n")
    with pytest.raises(ValueError, match="no 'tickers' column"):
        read_watchlist_csv(spark, str(tmp_path))


def test_read_raises_if_any_file_has_invalid_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text("tickers\n" + "AAA\n" * 50)
    (tmp_path / "wrong.csv").write_text("symbol\nBBB\n")
    with pytest.raises(Exception, match="header does not conform|no 'tickers' column"):
        read_watchlist_csv(spark, str(tmp_path)).collect()
