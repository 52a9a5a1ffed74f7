"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import pytest

from martwright.llm.decontamination import drop_contaminated, find_contamination
from martwright.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    index_by_id,
    documents,
    make_prose,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id bigint, text string"


def reference_hits(
    words: list[str], items: list[list[str]], window_size: int, min_overlap: float
):
    hit_positions, matched_ids = set(), set()
    for item_id, item in enumerate(items):
        for window in (
            item[i : i + window_size]
            for i in range(max(1, len(item) - window_size + 1))
        ):
            ngram_size = min(2, len(window))
            for start in range(len(words) - len(window) + 1):
                ngram_matches = [
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in range(len(window) - ngram_size + 1)
                ]
                if sum(ngram_matches) >= min_overlap * len(ngram_matches):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(("share", "index_bytes"), [(1.0, 2_000), (0.6, 10**6)])
def test_prefix_filter_has_no_false_negatives(spark, share, index_bytes):
    rng = random.Random(4)
    texts = [
        rng.choices("abcdz", [9, 9, 5, 3, 1], k=rng.randrange(40)) for _ in range(150)
    ]
    items = [
        ["z"],
        ["d", "c"],
        *[rng.choices("abcd", k=n) for n in (4, 6, 7, 12, 12, 15)],
    ]
    items.append(items[3])
    df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = documents(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    results = index_by_id(
        find_contamination(df, benchmark, 6, 2, share, max_index_bytes=index_bytes)
    )
    for doc_id, words in enumerate(texts):
        row = results[doc_id]
        hit_positions = [
            i for span in row.hit_spans for i in range(span.start, span.end)
        ]
        assert (hit_positions, row.item_ids) == reference_hits(words, items, 6, share)
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))


def test_handles_edge_cases_five_percent_threshold_and_empty_inputs(spark):
    suffix = " ".join(LONG_TEXT.split()[-14:])
    items = [
        (1, "Édith's"),
        (1, "Édith's"),
        (2, None),
        (3, "?!"),
        (None, "nameless"),
        (4, suffix),
    ]
    benchmark = documents(spark, items, ITEM_SCHEMA)
    contaminated = [
        (20, f"ÉDITH_S {make_prose(1, 38)}"),
        (21, "Nameless."),
        (None, "Édith s"),
    ]
    clean = [*EDGE_CASE_ROWS, (22, f"Édith's {make_prose(1, 39)}"), (23, "édith's")]
    df = documents(spark, clean + contaminated)

    results = find_contamination(df, benchmark).collect()
    assert len(results) == len(set(clean + contaminated))
    assert {
        (r.doc_id, r.n_hit, *r.item_ids, r.contaminated) for r in results if r.n_hit
    } == {
        (5, 14, 4, False),
        (20, 2, 1, True),
        (21, 1, True),
        (22, 2, 1, False),
        (None, 2, 1, True),
    }
    clean_df = drop_contaminated(df, benchmark)
    assert clean_df.columns == df.columns and to_multiset(
        row[:2] for row in clean_df.collect()
    ) == to_multiset(clean)
    assert find_contamination(df.limit(0), benchmark).isEmpty()
    assert (
        find_contamination(df.where("doc_id = 20"), benchmark.limit(0)).first().n_hit
        == 0
    )


def test_query_matches_sql_definition_without_python_udfs(spark, small_dir, capsys):
    overlap = benchmark_overlap(spark, small_dir)
    overlap.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    assert_matches_sql(overlap, "benchmark_hits", small_dir)
