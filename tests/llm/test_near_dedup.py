"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import alignment, link_classes, near_dedup
from martwright.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from martwright.llm.order_minhash import Shingles
from martwright.llm.queries import near_duplicates, read_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_prose,
)
from tests.support import to_multiset, make_df, settings


def lcs_length(a, b) -> int:
    """Return the longest common subsequence length using unbanded dynamic programming."""
    row = np.zeros(len(b) + 1, int)
    for item in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == item)))
    return row[-1]


def reference_clusters(rows) -> dict[int, int]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        starts = range(max(1, len(words) - 4))
        shingles[doc_id] = np.array([hash(tuple(words[i : i + 5])) for i in starts])
    shingle_sets = {doc_id: set(hashes.tolist()) for doc_id, hashes in shingles.items()}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in itertools.combinations(shingles.items(), 2):
        if clusters[id_a] != clusters[id_b] and 4 * len(
            shingle_sets[id_a] & shingle_sets[id_b]
        ) > len(shingle_sets[id_a]):
            if 9 * lcs_length(a, b) >= 4 * (len(a) + len(b)):
                low, high = sorted((clusters[id_a], clusters[id_b]))
                clusters = {
                    doc_id: low if c == high else c for doc_id, c in clusters.items()
                }
    return clusters


def test_banded_alignment_matches_full_lcs(monkeypatch):
    monkeypatch.setattr(alignment, "STRIP_WIDTH", 5)
    rng = np.random.default_rng(3)
    for _ in range(1_500):
        a, b = (rng.integers(0, 3, rng.integers(1, 30)) for _ in "ab")
        n_common = lcs_length(a, b)
        threshold_tenths = rng.integers(2, 11)
        expected = 10 * n_common >= threshold_tenths * (len(a) + len(b) - n_common)
        assert alignment.is_similar(a, b, threshold_tenths / 10) == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    words = [f"w{n}" for n in range(400)]
    texts = [words, words[:320], words[200:] + words[:200], words[::-1], words * 2]
    sketches = Shingles.of(pa.array(map(" ".join, texts)), 1).sketches(
        2_000, sample_size=2
    )
    agreement = (sketches[1:] == sketches[0]).mean(axis=1)
    assert agreement[:3] == pytest.approx([0.8**2, 0.5, 0], abs=0.04)
    assert agreement[3] == pytest.approx(0.5**2, abs=0.04)


def test_merges_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(link_classes, "LINKS_PER_PORTION", 20)
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, 150) for leaf in range(100, 150)],
        (-1, -2),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        components_df = link_classes.find_connected_components(
            make_df(spark, edges, "a bigint, b bigint")
        )
    expected_components = range(-2, 0), range(60), range(100, 151)
    assert sorted(components_df.collect()) == [
        (node, nodes[0]) for nodes in expected_components for node in nodes
    ]


def test_tiles_oversized_bucket_without_losing_edges(spark, monkeypatch):
    """Cover copies at varying edit distances from one original, plus a chain of cumulative edits."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 4 * near_dedup.MIN_SHINGLES)
    original = make_prose(1, 200)
    texts = [replace_words(original, seed, n_edits=2 + seed % 7) for seed in range(90)]
    texts += itertools.accumulate(
        range(100, 125),
        lambda text, seed: replace_words(text, seed, 3),
        initial=texts[6],
    )
    texts += [texts[5]] * 20 + [
        f"{original} {make_prose(n, 150)}" for n in range(200, 215)
    ]
    random.Random(0).shuffle(texts)

    expected = reference_clusters(enumerate(texts))
    assert 20 < len(set(expected.values())) < 100
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert dict(clusters.drop("n_rows").collect()) == expected


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    words = make_prose(30, 104).split()
    expected_rows = [
        *dict.fromkeys(EDGE_CASE_ROWS),
        (20, None),
        (21, "?!"),
        (22, "one two three"),
        (23, "one two four"),
        (30, " ".join(words)),
        (31, " ".join(words[52:] + words[:52])),
        (32, " ".join(words[21:])),
    ]
    duplicate_rows = [
        (7, make_prose(7, 80)),
        (22, "same id, greater text"),
        (40, ""),
        (41, "One, two; THREE"),
        (42, " ".join(words[:84])),
        (43, replace_words(LONG_TEXT, 0, n_edits=1)),
    ]
    df = documents(spark, expected_rows + duplicate_rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        expected_rows
    )
    assert drop_near_duplicates(df.limit(0)).isEmpty()


def test_sample_document_clusters_match_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, c, doc_id == c) for doc_id, c in reference_clusters(rows).items()
    ]
    assert to_multiset(near_duplicates(spark, small_dir).collect()) == to_multiset(
        expected
    )
