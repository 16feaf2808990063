"""Cluster near-duplicates using MinHash LSH with tensored banding, verified on full shingle sets.

1. Documents with identical shingle sets are linked up front, and only the first is kept for LSH.
2. Half keys are paired into bucket keys. Documents that share a bucket are candidates.
3. Buckets are pooled by their lowest ID, since near-duplicates collide in hundreds of tables. A
   pool that fits in a tile is verified by one task, which returns a spanning forest instead of all
   pairs.
4. A larger pool is hash-partitioned into tiles twice, which connects most of a large cluster in
   linear time. Any remaining edges between components are then found exactly: prefix filtering
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) prunes documents
   that cannot have one, and tiles cover every remaining pair. Bucket sizes are never capped.

Every join of documents to their set, bucket or pool is salted, since these keys may be skewed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import apply_text_udf, text_bytes, unique_column_name
from fleetmart.llm.joins import (
    join_lookup,
    find_rows_with_duplicate_keys,
    possible_matches,
)
from fleetmart.llm.minhash import TensoredBands, hash_shingles, cluster_similar_sets
from fleetmart.operators.components import find_connected_components
from fleetmart.operators.joins import salted_join
from fleetmart.sources.scratch import materialize

_DOCUMENTS_PER_TILE = 128
_NUM_COUNTERS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    """The minimum Jaccard similarity between shingle sets, as a percentage."""
    bands: TensoredBands = TensoredBands()
    """The default misses about one in a million pairs at 80%. Lower thresholds need more halves."""
    tile_shingles: int = 1 << 19
    """The approximate number of shingles a task compares at once. Does not affect the result."""


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle forms
    one shingle. `component_id` is the lowest ID in the connected component; that document is kept.

    Null texts and texts without words match nothing. Neither does a row with a null ID, which is
    kept and has a null component. Rows that share an ID are treated as one document with the
    matches of all their texts. Other columns are ignored.
    """
    sketches = _compute_sketches(documents, config)
    roots = _find_duplicate_roots(documents, sketches, config)
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("parent", "doc_id").alias("component_id"),
        F.isnull("parent").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their original columns."""
    roots = _find_duplicate_roots(
        documents, _compute_sketches(documents, config), config
    )
    root_lookup = roots.select(
        F.col("node").alias("key"), F.col("parent").alias("note")
    )
    original_col = unique_column_name(documents, "original")
    joined = join_lookup(
        documents, F.col("doc_id").cast("long"), root_lookup, original_col
    )
    return joined.filter(F.isnull(original_col)).drop(original_col)


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def make_sketch_fn():
        permutations = config.bands.permutations()

        def compute_sketch(text: bytes) -> tuple:
            shingles = hash_shingles(text, config.shingle_words)
            half_keys = config.bands.half_keys(shingles, permutations)
            return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), half_keys

        return compute_sketch

    sketch_schema = "n_shingles long, fingerprint binary, halves array<long>"
    sketches = documents.select(
        F.col("doc_id").cast("long"),
        apply_text_udf(make_sketch_fn, sketch_schema, "text").alias("sketch"),
    )
    return materialize(sketches.select("doc_id", "sketch.*"))


def _find_duplicate_roots(
    documents: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-root document (`node`) to the lowest ID in its component (`parent`)."""
    unique_sketches, exact_match_edges = _deduplicate_shingle_sets(sketches)
    pools = _build_candidate_pools(unique_sketches)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    texts = possible_matches(
        texts, F.col("doc_id"), pools.select(F.col("doc_id").alias("key"))
    )
    texts = materialize(texts.distinct())

    sized_pools = find_rows_with_duplicate_keys(
        pools, "pool", tiles=_num_tiles(F.sum(_document_weight(config)), config)
    )
    tile_ids = F.array_distinct(
        F.array(*(_hash_bucket(F.col("tiles"), seed) for seed in (0, 1)))
    )
    edges = _verify_candidates(
        sized_pools.withColumn("tile", F.explode(tile_ids)), texts, config
    )

    oversized_pools = sized_pools.filter(F.col("tiles") > 1)
    if not oversized_pools.isEmpty():
        edges = find_connected_components(edges)
        prefix_pools = _build_prefix_pools(
            texts.join(oversized_pools, "doc_id", "left_semi"), config
        )
        tiles = _build_comparison_tiles(prefix_pools, edges, config)
        edges = edges.union(_verify_candidates(tiles, texts, config))
    return find_connected_components(edges.union(exact_match_edges))


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID sketch for each shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    first_sketch = F.min_by(F.struct("doc_id", "n_shingles", "halves"), "doc_id").alias(
        "first"
    )
    grouped = valid_sketches.groupBy("fingerprint").agg(
        first_sketch, F.count("*").alias("documents")
    )
    unique_sketches = materialize(grouped.select("fingerprint", "documents", "first.*"))
    parents = unique_sketches.filter("documents > 1").select(
        "fingerprint", F.col("doc_id").alias("parent")
    )
    edges = salted_join(valid_sketches, parents, ["fingerprint"], "inner").select(
        "doc_id", "parent"
    )
    return unique_sketches, materialize(
        edges.filter(F.col("doc_id") != F.col("parent"))
    )


def _build_candidate_pools(sketches: DataFrame) -> DataFrame:
    """Return `pool`, `doc_id` and `n_shingles` rows such that every candidate pair shares a pool.

    A half key unique to one document cannot be part of a shared bucket key, so it is not paired.
    """
    member_cols = ["doc_id", "n_shingles"]
    half_key = F.col("half")
    is_left = half_key % 2 == 0
    buckets = (
        find_rows_with_duplicate_keys(
            sketches.select(*member_cols, F.explode("halves").alias("half")), "half"
        )
        .groupBy(*member_cols)
        .agg(
            F.collect_set(F.when(is_left, half_key)).alias("lefts"),
            F.collect_set(F.when(~is_left, half_key)).alias("rights"),
        )
        .withColumn("left_half", F.explode("lefts"))
        .withColumn("right_half", F.explode("rights"))
        .select(*member_cols, F.xxhash64("left_half", "right_half").alias("bucket"))
    )
    candidates = find_rows_with_duplicate_keys(
        buckets, "bucket", leader=F.min("doc_id")
    )
    candidates = materialize(candidates.select("leader", *member_cols).distinct())
    pool_by_leader = (
        candidates.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "pool")
    )
    pools = salted_join(candidates, pool_by_leader, ["leader"], "inner")
    return materialize(pools.select("pool", *member_cols).distinct())


def _build_prefix_pools(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Use prefix filtering to build pools such that every pair of similar texts shares a pool.

    The output schema matches `_build_candidate_pools`. With shingles in a fixed global order, the
    overlap of two texts is bounded by the suffix length (`rest`) at their first common shingle. A
    text is indexed under each shingle whose suffix is long enough. Any order yields the same edges,
    but putting rare shingles first yields the smallest pools.
    """
    threshold_pct = config.percent
    set_size = F.col("n_shingles")
    suffix_length = F.col("rest")
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, config)
    )

    def extract_prefix(text: bytes) -> list[tuple]:
        shingles = hash_shingles(text, config.shingle_words).view(np.int64)
        rare_first = shingles[
            np.argsort(frequencies.value[shingles % _NUM_COUNTERS], kind="stable")
        ]
        suffix_lengths = range(
            len(shingles), (threshold_pct * len(shingles) - 1) // 100, -1
        )
        return [
            (len(shingles), *entry)
            for entry in zip(rare_first.tolist(), suffix_lengths, strict=False)
        ]

    prefix_schema = "array<struct<n_shingles:long,shingle:long,rest:long>>"
    prefixes = texts.select(
        "doc_id",
        apply_text_udf(lambda: extract_prefix, prefix_schema, "text").alias("prefix"),
    )
    prefixes = materialize(prefixes.select("doc_id", F.inline("prefix")))
    return (
        find_rows_with_duplicate_keys(
            prefixes, "shingle", pool=F.min("doc_id"), least=F.min(set_size)
        )
        .filter(
            (100 + threshold_pct) * suffix_length
            >= threshold_pct * (set_size + F.col("least"))
        )
        .select("pool", "doc_id", "n_shingles")
        .distinct()
    )


def _estimate_shingle_frequencies(
    texts: DataFrame, config: SimilarityConfig
) -> np.ndarray:
    """Estimate shingle frequencies by hashing shingles into a fixed number of counters."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for text in (text.as_py() for batch in batches for text in batch[0]):
            counts[hash_shingles(text, config.shingle_words) % _NUM_COUNTERS] += 1
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts > 1), "count": counts[counts > 1]}
        )

    partial_counts = texts.select(text_bytes("text")).mapInArrow(
        count_shingles, "counter long, count long"
    )
    indices, totals = map(
        np.asarray, partial_counts.groupBy("counter").sum("count").toArrow().columns
    )
    return np.bincount(indices, totals, _NUM_COUNTERS)


def _build_comparison_tiles(
    pools: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair in a pool, except pairs within its main (largest) component.

    Members outside that component are hashed into the first (outer) blocks, and members inside it
    into the remaining (inner) blocks. A tile pairs an outer block with any other block.
    """
    members = pools.join(roots, F.col("doc_id") == F.col("node"), "left")
    members = materialize(
        members.select(
            *pools.columns, F.coalesce("parent", "doc_id").alias("component")
        )
    )
    pool_layouts = (
        members.groupBy("pool", "component")
        .agg(F.sum(_document_weight(config)).alias("load"))
        .groupBy("pool")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("main"),
            _num_tiles(F.max("load"), config).alias("inner"),
            _num_tiles(F.sum("load") - F.max("load"), config).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    in_main = F.col("component") == F.col("main")
    block_id = F.when(in_main, num_outer + _hash_bucket(num_inner)).otherwise(
        _hash_bucket(num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        salted_join(members, pool_layouts, ["pool"], "inner")
        .select(
            "pool",
            "doc_id",
            block_id.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .filter(F.col("block") != F.col("partner"))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from `node` to a lower-ID `parent` connecting all similar texts in each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = [
            hash_shingles(text, config.shingle_words)
            for text in tile["text"].to_pylist()
        ]
        nodes = tile["doc_id"].to_numpy()
        parents = nodes[cluster_similar_sets(shingle_sets, config.percent)]
        return pa.table(
            {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
        )

    return (
        tiles.join(texts, "doc_id")
        .select("pool", "tile", "doc_id", text_bytes("text").alias("text"))
        .groupBy("pool", "tile")
        .applyInArrow(find_edges, "node long, parent long")
    )


def _document_weight(config: SimilarityConfig) -> Column:
    """Return the tile capacity a document uses. A minimum weight bounds the documents per tile."""
    min_weight = config.tile_shingles // _DOCUMENTS_PER_TILE
    return F.least(
        F.greatest("n_shingles", F.lit(min_weight)), F.lit(config.tile_shingles)
    )


def _num_tiles(total_weight: Column, config: SimilarityConfig) -> Column:
    return F.ceil(total_weight / config.tile_shingles)


def _hash_bucket(num_buckets: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", "pool", F.lit(seed)), num_buckets)
