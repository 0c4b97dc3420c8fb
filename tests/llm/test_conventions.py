"""Contract tests for all operators and stages: edge-case rows, extra columns and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barhouse.llm import url_filter
from barhouse.llm.decontamination import find_contamination
from barhouse.llm.exact_dedup import mark_copies
from barhouse.llm.jaccard_join import near_duplicate_groups
from barhouse.llm.language_id import identify_languages, train_language_classifier
from barhouse.llm.licenses import scan_licenses
from barhouse.llm.mixing import Mix, plan_mix
from barhouse.llm.quality import score_quality
from barhouse.llm.queries import read_table
from barhouse.llm.substring_dedup import remove_repeated_passages
from barhouse.llm.warc import read_warc, write_warc
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_PAGES,
    EDGE_CASE_TABLES,
    count_rows_by,
    table,
    write_tables,
)
from tests.support import make_df

# Names that collide with the operators' temporary columns, plus some that need quoting.
EXTRA_COLUMNS = (
    "row id key digest serial words step node hash token weight _part a.b `c`".split()
)


def with_extra_columns(df):
    extra_cols = (
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in EXTRA_COLUMNS
    )
    return df.select(
        "*", *extra_cols, *(F.lit("old").alias(name) for name in ("N_Words", "kept"))
    )


def judge_sources_as_urls(docs):
    rules = url_filter.compile_pattern_rules(
        make_df([("block", "web")], "verdict string, pattern string")
    )
    return url_filter.classify_urls(
        docs.withColumn("url", F.concat(F.lit("x://"), "source")), rules
    )


OPERATORS = {
    "substrings": remove_repeated_passages,
    "urls": judge_sources_as_urls,
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "licenses": scan_licenses,
    "languages": lambda docs: identify_languages(docs, train_language_classifier(docs)),
    "near duplicates": near_duplicate_groups,
    "mix": lambda docs: plan_mix(docs, Mix([1])),
    "copies": mark_copies,
    "quality": lambda docs: score_quality(docs, docs),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all stages and operators concurrently, since one job on small data leaves cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)
    docs = with_extra_columns(read_table(spark, data_dir, "documents"))

    def run_case(name):
        df = (
            STAGES[name](spark, docs, data_dir)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in [*STAGES, *OPERATORS]}


def count_document_rows(rows):
    assert all(row[name] == {name: 1} for row in rows for name in EXTRA_COLUMNS)
    return Counter(
        (row.doc_id, row.text, row.lang, row.source, row.n_chars) for row in rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(outcomes, name):
    rows = outcomes[name].result()
    assert count_document_rows(rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert set(Counter(field.lower() for field in rows[0].__fields__).values()) == {1}


@pytest.mark.parametrize(
    ("name", "dropped_ids"),
    [
        ("exact_dedup", [-9001, None, None, 9002, 9006, 9006]),
        ("jaccard_join", [None, 9006, 9006, 9008, 9009]),
        (
            "benchmark_decontamination",
            [-9001, None, *[9006] * 3, 9007, 9007, 9008, 9009, 2**62],
        ),
    ],
)
def test_stage_drops_expected_edge_case_rows(outcomes, name, dropped_ids):
    output_counts = count_document_rows(outcomes[name].result())
    assert output_counts <= Counter(EDGE_CASE_DOCUMENTS)
    dropped_rows = (Counter(EDGE_CASE_DOCUMENTS) - output_counts).elements()
    assert Counter(row[0] for row in dropped_rows) == Counter(dropped_ids)


@pytest.mark.parametrize("name", ["quality_classifier", "source_mixing"])
def test_word_based_stage_drops_blank_rows_and_keeps_long_document(outcomes, name):
    ids = {row[0] for row in count_document_rows(outcomes[name].result())}
    assert 9005 in ids and not ids & {9002, 9003, 9004}


def test_source_mixing_replaces_conflicting_input_columns(spark):
    added_cols = ["epoch", "n_words", "truncated"]
    docs = table("documents", [(1, "a b", "en", "web", 3)])
    input_df = docs.withColumns({name.title(): F.lit("old") for name in added_cols})
    mixed_df = STAGES["source_mixing"](spark, input_df, "")
    assert mixed_df.columns[-3:] == added_cols and len(mixed_df.columns) == len(
        input_df.columns
    )
    assert count_rows_by(mixed_df, *added_cols) == {(0, 2, False): 1}


def test_warc_round_trip_ignores_extra_columns(tmp_path):
    archives = write_warc(
        with_extra_columns(table("pages", EDGE_CASE_PAGES)), str(tmp_path)
    )
    records = read_warc(with_extra_columns(archives))
    assert count_rows_by(records, "page_id") == Counter(
        page[:1] for page in EDGE_CASE_PAGES
    )
