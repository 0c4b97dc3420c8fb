"""Test the corpus queries and pipeline on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barhouse.llm import sql
from barhouse.llm.__main__ import main
from barhouse.llm.queries import QUERIES
from tests.llm import chats
from tests.llm.corpus import (
    EDGE_CASE_TABLES,
    PASSAGE,
    SCHEMAS,
    mutate_text,
    generate_text,
    split_on_whitespace,
    write_tables,
)
from tests.support import assert_same_rows, get_sample_data_dir

QUERIES_WITH_SQL = ("repeated_passages", "benchmark_overlap", "exact_copies")
PAGE_QUERIES = ("url_verdicts", "archived_pages")
CONVERSATION_QUERIES = {
    "conversation_repairs": chats.expected_repairs,
    "shared_prefixes": chats.expected_nodes,
    "formatted_chats": chats.expected_readings,
}
JVM_ONLY_QUERIES = (
    "url_verdicts benchmark_overlap document_licenses source_mix exact_copies".split()
)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders):
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, dataset): pool.submit(query, spark, folder)
            for name, query in QUERIES.items()
            for dataset, folder in folders.items()
        }


def read_input_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet")


def run_sql(statement, folder):
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        for name in SCHEMAS:
            conn.register(name, read_input_table(folder, name))
        return conn.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in CONVERSATION_QUERIES]
)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_returns_one_row_per_input_row(outcomes, folders, name, data):
    result_df = outcomes[name, data].result()
    assert result_df.dtypes == outcomes[name, "sample"].result().dtypes
    actual = result_df.toArrow()
    input_table = read_input_table(
        folders[data], "pages" if name in PAGE_QUERIES else "documents"
    )
    assert Counter(actual[0].to_pylist()) == Counter(input_table[0].to_pylist())
    if name in QUERIES_WITH_SQL:
        assert_same_rows(actual, run_sql(sql.load_sql(name), folders[data]))


@pytest.mark.parametrize("name", CONVERSATION_QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_conversation_query_matches_brute_force(outcomes, folders, name, data):
    result_df = outcomes[name, data].result()
    assert result_df.dtypes == outcomes[name, "sample"].result().dtypes
    turns = [
        tuple(row.values())
        for row in read_input_table(folders[data], "conversations").to_pylist()
    ]
    chats.assert_rows_start_with(
        result_df, CONVERSATION_QUERIES[name](chats.group_by_conversation(turns))
    )


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_jvm_only_query_plan_has_no_python_udf_or_cross_join(outcomes, name, capsys):
    outcomes[name, "sample"].result().explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_language_id_is_accurate_on_held_out_documents(outcomes, folders):
    pdf = outcomes["document_languages", "sample"].result().toPandas()
    pdf = pdf.merge(read_input_table(folders["sample"], "documents").to_pandas())
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() >= 0.97


def test_locates_license_at_end_of_long_text(outcomes):
    row = outcomes["document_licenses", "odd"].result().where("doc_id = 9005").first()
    assert row[1:] == (30_065, 1, 30_063, 30_063, "mit", "mit", 1)


def test_cli_writes_query_result(spark, outcomes, folders, tmp_path):
    main(["exact_copies", folders["odd"], str(tmp_path / "copies")])
    output_df = spark.read.parquet(str(tmp_path / "copies"))
    assert_same_rows(output_df, outcomes["exact_copies", "odd"].result())


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(120)}
    dirty = {
        # Deliberately corrupted to trigger the quality filter.
        200: generate_text(200, 200).upper().replace(" ", "!! "),
        201: clean[1],
        202: mutate_text(clean[2], 1, 0),
        203: f"{generate_text(203, 200)} {PASSAGE}",
    }
    folder = write_tables(
        tmp_path,
        documents=[
            (n, text, "en", "web", len(text)) for n, text in (clean | dirty).items()
        ],
        labels=[(n, 1, 0) for n in range(0, 120, 2)],
        benchmark=[(1, PASSAGE)],
    )
    corpus_pipeline.main([folder, f"{folder}/mix"])
    mixed_rows = spark.read.parquet(f"{folder}/mix").collect()
    assert sorted(row.doc_id for row in mixed_rows) == [0, *range(2, 120), 201]
    assert all(
        row.n_words == len(split_on_whitespace(row.text)) == 200 for row in mixed_rows
    )


def test_pipeline_returns_empty_mix_for_empty_input(spark, folders):
    mixed_df = corpus_pipeline.run(spark, folders["empty"])
    assert mixed_df.isEmpty() and {"doc_id", "text", "epoch"} < set(mixed_df.columns)
