"""An exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

1. Texts are deduplicated, and each distinct text becomes a node with a sketch split into blocks.
2. Nodes are bucketed by their rarest blocks, per size band. Similar nodes always share a bucket;
   boilerplate produces frequent blocks, which prefix filtering skips.
3. Buckets with the same best-connected node merge into a canopy, so that a text is sent to a few
   tasks rather than one per block. Large canopies are split into tiles of bounded size.
4. Tiles first receive only stored sketches, whose Hamming distances prune most pairs. Texts are
   fetched for the remaining candidate pairs, which are verified on their shingle sets.

Shingles are compared by 64-bit hash. Words are split on ASCII whitespace and compared ignoring
ASCII case. A text with fewer words than the shingle size is treated as a single shingle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.llm import parity_sketch
from barhouse.llm.bloom import apply_bloom_filter
from barhouse.llm.parity_sketch import Similarity
from barhouse.llm.tables import pack_rows, materialize, unpack_rows, workspace
from barhouse.llm.text import WHITESPACE, null_to_empty, text_digest
from barhouse.operators.components import connected_components
from barhouse.operators.skew import fan_out

SHINGLES_PER_PART = 500_000

# Fixed per-text overhead, in shingles, which bounds the number of pairs in a tile of short texts.
_SHINGLES_PER_TEXT = 250

_TILE_KEY = ("canopy", "low_part", "high_part")

_TileStep = Callable[[pa.Table, Similarity], pa.Table]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    part_size: int = SHINGLES_PER_PART,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Pairs that are already connected are not compared, so the cost of a large near-duplicate group
    is roughly linear in its size. Null and blank texts have no shingles, match nothing and keep
    their own id. Rows are matched on text regardless of id; null ids are ignored when choosing the
    ``component_id``, which is null only if every id in the component is null.
    """
    rows = pack_rows(
        docs, doc_id=F.col("doc_id").cast("long"), digest=text_digest(null_to_empty())
    )
    labelled = rows.join(
        _label_components(docs, similarity, part_size), "digest", "left"
    )
    component = F.when(F.col("n_shingles") > 0, F.col("leader.first_id")).otherwise(
        F.col("doc_id")
    )
    return unpack_rows(labelled, "n_shingles", component_id=component)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    part_size: int = SHINGLES_PER_PART,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`.

    Exactly one is kept even with tied ids or duplicate rows. All null and blank texts are kept.
    """
    labels = _label_components(docs, similarity, part_size)
    canonical = labels.filter(F.col("digest") == F.col("leader.digest"))
    rows = pack_rows(
        docs,
        digest=text_digest(null_to_empty()),
        seniority=_dedup_sort_key("doc_id"),
        has_words=null_to_empty().rlike(f"[^{WHITESPACE}]"),
    )
    first_row = F.min_by("row", "seniority").alias("row")
    deduped = (
        rows.filter("has_words")
        .groupBy("digest")
        .agg(first_row)
        .join(canonical, "digest", "left_semi")
    )
    return unpack_rows(
        deduped.select("row").union(rows.filter("NOT has_words").select("row"))
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    part_size: int = SHINGLES_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the documents that have each text.

    A text is identified by its smallest non-null id. Each pair appears once, as ``text_id,
    other_text_id, jaccard``, and the members are the input rows with their ``text_id``. The pair
    count is quadratic in group size, so prefer :func:`near_duplicate_groups` for large groups.
    """
    with workspace(docs.sparkSession) as keep:
        join = _SimilarityJoin(docs, similarity, part_size)
        ids = join.nodes.select("node", F.col("first_id").alias("id"))
        pairs = keep(
            materialize(join.all_links())
            .join(ids, "node")
            .join(ids.toDF("other", "other_id"), "other")
            .select(F.array_sort(F.array("id", "other_id")).alias("ids"), "jaccard")
            .selectExpr("ids[0] AS text_id", "ids[1] AS other_text_id", "jaccard")
        )
        text_ids = keep(join.nodes.select("digest", F.col("first_id").alias("text_id")))
    members = pack_rows(docs, digest=text_digest(null_to_empty())).join(
        text_ids, "digest", "left"
    )
    return pairs, unpack_rows(members, "text_id")


def _dedup_sort_key(id_column: str, *tie_breakers: str) -> Column:
    return F.struct(F.isnull(id_column).alias("lacks_id"), id_column, *tie_breakers)


def _label_components(
    docs: DataFrame, similarity: Similarity, part_size: int
) -> DataFrame:
    """Return ``n_shingles`` and the component's representative (``leader``) per text ``digest``."""
    with workspace(docs.sparkSession) as keep:
        join = _SimilarityJoin(docs, similarity, part_size)
        nodes = materialize(_with_component(join.nodes.drop("bands"), join.roots()))
        canonical = materialize(
            nodes.groupBy("component").agg(
                F.min(_dedup_sort_key("first_id", "digest")).alias("leader")
            )
        )
        return keep(
            nodes.join(canonical, "component").select("digest", "n_shingles", "leader")
        )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = nodes.join(roots, "node", "left")
    return with_roots.withColumn("component", F.coalesce("root", "node")).drop("root")


def _prefix_filter_keys(nodes: DataFrame) -> DataFrame:
    """Return each node's shared keys, minus the ``spare`` most frequent per band, with a count."""
    keys = nodes.select("node", F.posexplode("bands").alias("band", "sketch")).select(
        "node", "band", "sketch.spare", F.explode("sketch.keys").alias("key")
    )
    shared_keys = materialize(
        keys.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    by_frequency = Window.partitionBy("node", "band").orderBy(F.desc("holders"), "key")
    full_window = by_frequency.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        keys.join(shared_keys, "key")
        .withColumn("rank", F.row_number().over(by_frequency))
        .withColumn("buckets", F.count("*").over(full_window) - F.col("spare"))
        .filter("rank > spare")
        .select("key", "node", "buckets")
    )


def _assign_canopies(nodes: DataFrame) -> DataFrame:
    """Return ``canopy, node`` rows such that every similar pair shares at least one canopy."""
    postings = materialize(_prefix_filter_keys(nodes))
    centre = F.max(F.struct("buckets", "node"))["node"].alias("canopy")
    centres = materialize(
        postings.groupBy("key").agg(centre, F.count("*").alias("n")).filter("n > 1")
    )
    return postings.join(centres, "key").select("canopy", "node").distinct()


class _SimilarityJoin:
    """Holds the materialized nodes and canopies of one join, and verifies its candidate pairs."""

    def __init__(self, docs: DataFrame, similarity: Similarity, part_size: int) -> None:
        self._similarity = similarity
        texts = docs.select(
            text_digest(null_to_empty()).alias("digest"),
            F.col("doc_id").cast("long").alias("doc_id"),
            null_to_empty().alias("text"),
        )
        sketch_fn = partial(parity_sketch.sketch, similarity=similarity)
        self.nodes = materialize(
            texts.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.any_value("text").alias("text"))
            .mapInArrow(sketch_fn, parity_sketch.SKETCH_SCHEMA)
            .withColumn("node", F.monotonically_increasing_id())
        )
        load = (F.col("n_shingles") + _SHINGLES_PER_TEXT) / part_size
        loads = self.nodes.select(
            "node", "digest", F.least(load, F.lit(1.0)).alias("load")
        )
        self._members = materialize(_assign_canopies(self.nodes).join(loads, "node"))
        candidate_texts = apply_bloom_filter(
            texts.drop("doc_id"), self._members, "digest"
        )
        self._texts = materialize(candidate_texts.dropDuplicates(["digest"]))
        compact_fn = partial(parity_sketch.compact_sketches, similarity=similarity)
        self._sketches = materialize(
            self._texts.mapInArrow(compact_fn, parity_sketch.COMPACT_SKETCH_SCHEMA)
        )

    def roots(self) -> DataFrame:
        """Return ``node, root`` for every node that is connected to a lower-numbered one.

        The first pass resolves every canopy that fits in one tile, and connects the dense groups
        in the others. The second only compares pairs with a node outside a large canopy's largest
        component.
        """
        sizes = materialize(
            self._members.groupBy("canopy").agg(
                _count_parts(F.col("load")).alias("parts")
            )
        )
        members = self._members.join(sizes, "canopy")
        roots = connected_components(self._merge(_assign_overlapping_parts(members)))
        oversized = materialize(
            _with_component(members.filter("parts > 1").drop("parts"), roots)
        )
        if oversized.isEmpty():
            return roots
        largest_components = materialize(
            oversized.groupBy("canopy", "component")
            .agg(F.count("*").alias("nodes"))
            .groupBy("canopy")
            .agg(F.max_by("component", "nodes").alias("main"))
        )
        in_largest = F.col("component") == F.col("main")
        new_edges = self._merge(
            _build_all_pairs_tiles(
                materialize(oversized.join(largest_components, "canopy")),
                settled=in_largest,
            )
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges))
        )

    def all_links(self) -> DataFrame:
        """Return ``node, other, jaccard`` for every similar pair."""
        tiles = _build_all_pairs_tiles(
            self._members.withColumn("component", F.col("node")), F.lit(False)
        )
        return self._verify(
            tiles, parity_sketch.list_pairs, parity_sketch.PAIR_SCHEMA
        ).distinct()

    def _merge(self, tiles: DataFrame) -> DataFrame:
        return materialize(
            self._verify(
                tiles, parity_sketch.merge_components, parity_sketch.STAR_EDGE_SCHEMA
            )
        )

    def _verify(self, tiles: DataFrame, tile_fn: _TileStep, schema: str) -> DataFrame:
        with_texts = self._candidates(tiles).join(self._texts, "digest")
        return self._per_tile(with_texts.drop("digest"), tile_fn, schema)

    def _candidates(self, tiles: DataFrame) -> DataFrame:
        """Return the tile members whose sketches cannot rule out a match."""
        with_sketches = tiles.select(*_TILE_KEY, "part", "component", "digest").join(
            self._sketches, "digest"
        )
        schema = with_sketches.drop("sketch").schema
        return materialize(
            self._per_tile(with_sketches, parity_sketch.keep_candidates, schema)
        )

    def _per_tile(
        self, df: DataFrame, tile_fn: _TileStep, schema: StructType | str
    ) -> DataFrame:
        similarity = self._similarity
        grouped = fan_out(df, *_TILE_KEY).groupBy(*_TILE_KEY)
        return grouped.applyInArrow(lambda tile: tile_fn(tile, similarity), schema)


def _count_parts(load: Column) -> Column:
    return F.coalesce(F.ceil(F.sum(load)), F.lit(0))


def _assign_overlapping_parts(members: DataFrame) -> DataFrame:
    """Assign each node to up to two parts of its canopy, so components can merge across parts."""
    part_ids = (F.pmod(F.xxhash64("digest", F.lit(seed)), "parts") for seed in (1, 2))
    assigned = members.withColumn(
        "part", F.explode(F.array_distinct(F.array(*part_ids)))
    )
    part = F.col("part")
    return assigned.withColumns(
        {"low_part": part, "high_part": part, "component": F.col("node")}
    )


def _build_all_pairs_tiles(members: DataFrame, settled: Column) -> DataFrame:
    """Build tiles that cover every pair in a canopy, except pairs where both are ``settled``."""
    sizes = materialize(
        members.groupBy("canopy").agg(
            _count_parts(F.when(~settled, F.col("load"))).alias("open_parts"),
            _count_parts(F.when(settled, F.col("load"))).alias("settled_parts"),
        )
    )
    open_parts = F.col("open_parts")
    settled_parts = F.col("settled_parts")
    digest_hash = F.xxhash64("digest")
    part = F.when(settled, open_parts + F.pmod(digest_hash, settled_parts))
    n_partners = F.when(settled, open_parts).otherwise(open_parts + settled_parts)
    return (
        members.join(sizes.filter(open_parts > 0), "canopy")
        .withColumn("part", part.otherwise(F.pmod(digest_hash, open_parts)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("low_part", F.least("part", "partner"))
        .withColumn("high_part", F.greatest("part", "partner"))
    )
