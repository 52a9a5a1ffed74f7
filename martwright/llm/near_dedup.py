"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Exact duplicates collapse into one *node*, identified by their smallest `doc_id`.
2. Nodes with a matching sketch share an LSH *bucket*. Each is aligned with its bucket's *leader*,
   the member with the largest total bucket size and therefore the most likely original. This
   connects a near-duplicate group of any size with about one alignment per member.
3. If a bucket's other members still span several clusters, it is split into bounded-size *tiles*,
   where those clusters are compared until they are merged or shown to be distinct. Bucket size is
   therefore never capped, and the result matches an all-pairs alignment within every bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from martwright.llm.alignment import is_similar, find_spanning_edges
from martwright.llm.link_classes import find_connected_components
from martwright.llm.order_minhash import Shingles
from martwright.llm.steps import broadcast_if_small, materialize_with_cleanup
from martwright.llm.texts import annotate, literal_column, text_or_empty
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

# A tile is a pair of blocks, each holding about BLOCK_SHINGLES shingles. Every text counts as at
# least MIN_SHINGLES, which limits a block to about 256 texts.
BLOCK_SHINGLES = 1 << 17
MIN_SHINGLES = 1 << 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if at least `threshold` of their aligned shingles (`shingle_words`
    words each) match. At similarity `s`, they share a sketch with a probability of about
    `1 - (1 - s ** sample_size) ** n_sketches`. With the defaults, the false negative rate is
    3 in 100,000 at 0.8 and 4 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 20
    sample_size: int = 4


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its cluster id (`class_id`) and input row count (`n_rows`).

    A cluster is a connected component of documents with equal or similar `text`. Its id is the
    smallest `doc_id`, which breaks any tie. Case and ASCII punctuation are ignored, and texts are
    never truncated. A text shorter than one shingle matches only texts with the same words, and a
    text with no words, such as the empty string, matches only identical text.

    A document with null text forms its own cluster. Rows that share an id count as one document,
    and rows with a null id are dropped. Empty input gives empty output. Other columns are ignored.
    """
    texts = documents.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _assign_clusters(texts, config)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest `doc_id` in each cluster.

    If several rows share that id, the one with the smallest text is kept. Rows with a null id are
    always kept.
    """
    clusters = cluster_near_duplicates(documents, config)
    duplicate_ids = materialize(
        clusters.filter("doc_id != class_id OR n_rows > 1").select("doc_id")
    )
    repeated_canonical_ids = materialize(
        clusters.filter("doc_id = class_id AND n_rows > 1").select("doc_id")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids), documents["doc_id"] == ids["doc_id"], how
        )

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    row = min_by(struct(*map(literal_column, documents.columns)), struct("text"))
    deduplicated = (
        filter_by_ids(repeated_canonical_ids, "left_semi")
        .groupBy("doc_id")
        .agg(row.alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = materialize(
        annotate(
            texts.withColumn("digest", unhex(sha2("text", 256))),
            [text_or_empty()],
            partial(_compute_lsh_buckets, config),
            "length bigint, buckets array<bigint>",
            ["doc_id", "digest"],
        )
    )
    signature_aggs = [first(name).alias(name) for name in ("length", "buckets")]
    by_digest = signatures.filter(isnotnull("digest")).groupBy("digest")
    nodes = by_digest.agg(F.min("doc_id").alias("node"), *signature_aggs)
    doc_nodes = lookup_join(
        signatures, nodes.select("digest", "node"), "digest", "inner"
    )
    exact_edges = doc_nodes.filter("doc_id != node").selectExpr(
        "doc_id AS a", "node AS b"
    )

    candidates = materialize(_find_candidates(nodes))
    members = materialize(_with_leaders(candidates))
    sequences = materialize(_build_shingle_sequences(texts, candidates, config))
    leader_edges = _find_leader_edges(members, sequences, config.threshold)
    leader_components = find_connected_components(exact_edges.union(leader_edges))

    non_leaders = _relabel(
        members.filter("node != leader").withColumn("class", col("node")),
        leader_components,
    )
    tile_components = find_connected_components(
        _find_tile_edges(non_leaders, sequences, config.threshold)
    )
    row_counts = signatures.groupBy("doc_id").agg(count("*").alias("n_rows"))
    clustered = _relabel(
        _relabel(row_counts.withColumn("class", col("doc_id")), leader_components),
        tile_components,
    )
    return clustered.selectExpr("doc_id", "class AS class_id", "n_rows")


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "class"), "class")
    return joined.withColumn("class", coalesce("component", "class")).drop("component")


def _compute_lsh_buckets(config: SimilarityConfig, texts: pa.Array) -> list:
    shingles = Shingles.of(texts, config.shingle_words)
    sketches = shingles.sketches(config.n_sketches, config.sample_size)
    buckets = pa.FixedSizeListArray.from_arrays(sketches.ravel(), config.n_sketches)
    return [np.diff(shingles.bounds), buckets]


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return each `node` that shares `buckets`, with the total size of those buckets (`company`)."""
    exploded = nodes.select("node", "length", explode("buckets").alias("bucket"))
    bucket_sizes = exploded.groupBy("bucket").count().filter("count > 1")
    by_node = lookup_join(exploded, bucket_sizes, "bucket", "inner").groupBy(
        "node", "length"
    )
    return by_node.agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )


def _with_leaders(candidates: DataFrame) -> DataFrame:
    """Return one row per `node` and shared `bucket`, with the bucket's `leader`."""
    members = candidates.select(
        "node", "length", "company", explode("buckets").alias("bucket")
    )
    leader = F.min(struct(-col("company"), "node", "length"))
    leaders = members.groupBy("bucket").agg(
        leader["node"].alias("leader"), leader["length"].alias("leader_length")
    )
    return lookup_join(members.drop("company"), leaders, "bucket", "inner")


def _build_shingle_sequences(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each node's `shingles` as a packed sequence of 4-byte hashes."""

    def pack_shingles(chunk: pa.Array) -> list[list[bytes]]:
        shingles = Shingles.of(chunk, config.shingle_words)
        sequences = np.split(shingles.hashes.astype("<u4"), shingles.bounds[1:-1])
        return [[sequence.tobytes() for sequence in sequences]]

    candidate_ids = broadcast_if_small(nodes.selectExpr("node AS doc_id"))
    candidates = texts.filter(isnotnull("text")).join(
        candidate_ids, "doc_id", "left_semi"
    )
    packed = annotate(
        candidates, [text_or_empty()], pack_shingles, "shingles binary", ["doc_id"]
    )
    return packed.withColumnRenamed("doc_id", "node").distinct()


def _find_leader_edges(
    members: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    def align_pairs(
        node_shingles: pa.Array, leader_shingles: pa.Array
    ) -> list[list[bool]]:
        return [
            [
                is_similar(a, b, threshold)
                for a, b in zip(
                    _unpack_shingles(node_shingles), _unpack_shingles(leader_shingles)
                )
            ]
        ]

    length_cols = "length", "leader_length"
    length_filter = least(*length_cols) + 1 > threshold * greatest(*length_cols)
    pairs = (
        members.filter(length_filter)
        .filter("node != leader")
        .select("node", "leader")
        .distinct()
    )
    pairs = lookup_join(pairs, sequences, "node", "inner")
    pairs = lookup_join(
        pairs, sequences.toDF("leader", "leader_shingles"), "leader", "inner"
    )
    inputs = [col("shingles"), col("leader_shingles")]
    aligned = annotate(
        pairs, inputs, align_pairs, "is_similar boolean", ["node", "leader"]
    )
    return aligned.filter("is_similar").selectExpr("node AS a", "leader AS b")


def _find_tile_edges(
    non_leaders: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Find similarity edges between clusters that share a bucket.

    The bucket's largest cluster is assigned the last blocks, which are never paired with each other.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        clusters = tile["class"].to_numpy()
        blocks = tile["block"].to_numpy()
        edges = find_spanning_edges(
            _unpack_shingles(tile["shingles"]), clusters, blocks, threshold
        )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    cluster_size = F.sum(greatest("length", lit(MIN_SHINGLES))).alias("size")
    block_counts = (
        non_leaders.groupBy("bucket", "class")
        .agg(cluster_size)
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "class"))["class"].alias("main_class"),
            ceil(F.max("size") / BLOCK_SHINGLES).alias("main_blocks"),
            ceil((F.sum("size") - F.max("size")) / BLOCK_SHINGLES).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )
    is_single_tile = expr("main_blocks + other_blocks = 2")
    is_main_cluster = col("class") == col("main_class")
    block = (
        when(is_single_tile, 0)
        .when(is_main_cluster, expr("other_blocks + pmod(xxhash64(node), main_blocks)"))
        .otherwise(expr("pmod(xxhash64(node), other_blocks)"))
    )
    n_partners = col("other_blocks") + when(
        is_single_tile | is_main_cluster, 0
    ).otherwise(col("main_blocks"))
    tile_members = (
        lookup_join(non_leaders, block_counts, "bucket", "inner")
        .withColumn("partner", explode(F.sequence(lit(0), n_partners - 1)))
        .select("node", "class", "bucket", block.alias("block"), "partner")
        .withColumn("low", least("block", "partner"))
        .withColumn("high", greatest("block", "partner"))
    )
    # Range partitioning balances rows across tasks; hashing could put many full tiles in one task.
    tile_keys = ["bucket", "low", "high"]
    tiles = (
        lookup_join(tile_members, sequences, "node", "inner")
        .repartitionByRange(*tile_keys)
        .groupBy(tile_keys)
    )
    return tiles.applyInArrow(find_edges, "a bigint, b bigint")


def _unpack_shingles(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, "<u4") for packed in column.to_pylist()]
