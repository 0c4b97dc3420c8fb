"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as
``<table>.parquet``. Results contain digests instead of full texts, so runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import url_filter
from barhouse.llm.chat_format import format_chats, parse_chats
from barhouse.llm.conversation_repair import repair_conversations, repair_report
from barhouse.llm.decontamination import find_contamination
from barhouse.llm.digests import cumulative_sha256
from barhouse.llm.exact_dedup import mark_copies
from barhouse.llm.jaccard_join import Similarity, near_duplicate_groups
from barhouse.llm.language_id import identify_languages, train_language_classifier
from barhouse.llm.licenses import scan_licenses
from barhouse.llm.mixing import Mix, plan_mix
from barhouse.llm.prefix_trie import build_prefix_trie
from barhouse.llm.quality import score_quality, trusted_documents
from barhouse.llm.substring_dedup import remove_repeated_passages
from barhouse.llm.tables import literal_table
from barhouse.llm.text import WHITESPACE
from barhouse.llm.turns import CHUNK_KEY
from barhouse.llm.warc import read_warc, write_warc
from barhouse.sources.scratch import new_scratch_path

TRAINING_MIX = Mix(weights=(5, 2, 1), share=1.0, max_epochs=3)

# Each rule is (verdict, host, path prefix).
SITE_RULES = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and summarise the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", f"[{WHITESPACE}]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the site rules, falling back to the unwanted patterns."""
    sites = literal_table(spark, SITE_RULES, "verdict string, host string, path string")
    block_rules = [
        (url_filter.BLOCK, pattern) for pattern in url_filter.UNWANTED_PATTERNS
    ]
    patterns = literal_table(spark, block_rules, "verdict string, pattern string")
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns)
    )
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages").drop("html"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mentions (base matches) and its labels including notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space and read them back."""
    archives = write_warc(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return read_warc(archives).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.isnull("problem").alias("verified"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    classifier = train_language_classifier(
        docs.filter("NOT held_out").select("text", "lang")
    )
    predictions = identify_languages(docs.drop("lang"), classifier)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    config = Similarity(shingle_words=4, min_percent=85)
    grouped = near_duplicate_groups(read_table(spark, data_dir, "documents"), config)
    return grouped.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    marked = mark_copies(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and verdict, using a model trained on trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    quality_columns = "n_words", "perplexity", "quantile", "cutoff", "keep"
    return scored.select("doc_id", "lang", *quality_columns, "repetition", "repetitive")


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's structural errors and the minimum-cost edits that fix them."""
    return repair_digests(read_table(spark, data_dir, "conversations"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, its conversations and the tokens sharing saves."""
    return node_digests(read_table(spark, data_dir, "conversations"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation's turns and loss mask after a format/parse round trip."""
    return chat_digests(read_table(spark, data_dir, "conversations"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Return the repair report with a digest of the repaired turns as ``role:text`` lines."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    repaired_text = F.when(F.size("turns") > 0, F.array_join(lines, "\n"))
    chunks = (
        repair_conversations(turns).withColumn("repaired", repaired_text).drop("turns")
    )
    hashed = cumulative_sha256(chunks, "conv_id", "start", ["repaired"], separator="\n")
    return repair_report(hashed, _last_digest("repaired"))


def node_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node with a digest of the sorted conversation ids that end there."""
    trie = build_prefix_trie(turns, conversations)
    sorted_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    # Any number of duplicates can end at one node, so collect ids in ranges of 65,536.
    id_ranges = trie.ends.groupBy("node", F.shiftright("conv_id", 16).alias("start"))
    chunks = id_ranges.agg(sorted_ids.alias("ends"), F.lit(False).alias("is_whole"))
    hashed = cumulative_sha256(chunks, "node", "start", ["ends"], separator=",")
    nodes = trie.nodes.join(
        hashed.groupBy("node").agg(_last_digest("ends")), "node", "left"
    )
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    return nodes.withColumn("ends_sha256", digest).drop("node")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return the sizes and digests of the result."""
    chats = parse_chats(
        format_chats(turns).withColumn("formatted_chars", F.length("text"))
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    chunks = chats.select(
        *CHUNK_KEY,
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.length("loss_text").alias("loss_chars"),
        F.col("loss_text").alias("loss"),
        "formatted_chars",
        "escape_passes",
    )
    hashed = cumulative_sha256(chunks, "conv_id", "start", ["turns", "loss"])
    return hashed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        _last_digest("turns"),
        F.sum("loss_chars").alias("loss_chars"),
        _last_digest("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.max("escape_passes").alias("escape_passes"),
    )


def _last_digest(name: str) -> Column:
    return F.max_by(name, "start").alias(f"{name}_sha256")


QUERIES = {
    query.__name__: query
    for query in (
        repeated_passages,
        url_verdicts,
        benchmark_overlap,
        document_licenses,
        archived_pages,
        document_languages,
        near_duplicates,
        source_mix,
        exact_copies,
        document_quality,
        conversation_repairs,
        shared_prefixes,
        formatted_chats,
    )
}
