"""Tests for substring deduplication, checked against a brute-force comparison of all windows."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from martwright.llm import substring_dedup
from martwright.llm.queries import repeated_passages
from martwright.llm.substring_dedup import (
    remove_repeated_passages,
    strip_repeated_passages,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    index_by_id,
    documents,
    make_prose,
)
from tests.support import to_multiset


def reference_substring_dedup(
    rows: list[tuple[int, str]], width: int
) -> list[tuple[int, str]]:
    def enumerate_windows(words):
        return enumerate(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    first_doc_id = {}
    for doc_id, text in sorted(rows):
        for _, window in enumerate_windows(text.split()):
            first_doc_id.setdefault(window, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, window in enumerate_windows(text.split())
            if first_doc_id[window] < doc_id
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        deduplicated.append(
            (
                doc_id,
                " ".join(
                    w for i, w in enumerate(text.split()) if i not in removed_indices
                ),
            )
        )
    return deduplicated


@pytest.mark.parametrize(("width", "cells_per_run"), [(1, 8), (7, 8), (12, 1)])
def test_removes_all_duplicates_despite_sketch_collisions(
    spark, monkeypatch, width, cells_per_run
):
    monkeypatch.setattr(substring_dedup, "CELLS_PER_RUN", cells_per_run)
    rng = random.Random(width)
    words = ["a", "A", "a-rather-long-word-é"]
    rows = [
        (
            rng.randrange(-20, 150),
            " ".join(rng.choices(words, [4, 2, 1], k=rng.randrange(60))),
        )
        for _ in range(200)
    ]
    actual = remove_repeated_passages(documents(spark, rows), width).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        reference_substring_dedup(rows, width)
    )
    for row in actual:
        assert row.n_removed == sum(span.end - span.start for span in row.removed_spans)
        assert row.n_removed == row.n_words - len(row.text.split())


def test_sketch_prunes_nearly_all_unique_windows(spark):
    docs_df = documents(spark, [(n, make_prose(n, 1_000)) for n in range(50)])
    candidates = substring_dedup.find_candidate_runs(
        docs_df.withColumn("text_hash", lit(0)), 50
    ).collect()
    lengths = [
        run % 2**substring_dedup.RUN_LENGTH_BITS
        for row in candidates
        for run in row.runs
    ]
    assert sum(lengths) < 0.03 * 50 * 951


def test_edge_case_rows_preserve_whitespace_and_schema(spark):
    fifty_words, forty_nine_words = (" ".join(LONG_TEXT.split()[-n:]) for n in (50, 49))
    expected_by_input = {
        f"Head.\n{fifty_words}\n\nTail.\n": "Head.\n\nTail.\n",
        f" {fifty_words.replace(' ', chr(9))}  Tail\N{NO-BREAK SPACE}é": "Tail\N{NO-BREAK SPACE}é",
    }
    unchanged = [
        *EDGE_CASE_ROWS,
        (20, f"{forty_nine_words} end"),
        (21, f"{make_prose(21, 60)} " * 2),
        (None, fifty_words),
    ]
    docs_df = documents(
        spark, [*unchanged, *enumerate(expected_by_input, 30), (40, fifty_words)]
    )
    docs_df = docs_df.withColumn("n_chars", lit(-1).cast("bigint"))

    cleaned_df = strip_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    actual = cleaned_df.collect()
    assert {row[2:-1] for row in actual} == {docs_df.first()[2:-1]}
    assert to_multiset(
        (row.doc_id, row.text, row.n_chars) for row in actual
    ) == to_multiset(
        [(*row, -1) for row in unchanged]
        + [
            (n, text, len(text))
            for n, text in enumerate(expected_by_input.values(), 30)
        ]
    )
    assert strip_repeated_passages(docs_df.limit(0)).isEmpty()


def test_texts_without_words_are_unchanged(spark):
    actual = index_by_id(remove_repeated_passages(documents(spark, EDGE_CASE_ROWS[:3])))
    assert [actual[n][1:] for n, _ in EDGE_CASE_ROWS[:3]] == [
        (text, 0, 0, []) for _, text in EDGE_CASE_ROWS[:3]
    ]


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        repeated_passages(spark, small_dir), "words_after_repeats", small_dir
    )


def test_digest_ignores_whitespace_differences(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS[:4], (5, " a  b\t\r\n c\v\fd\N{NO-BREAK SPACE}e\x1c ")]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    data_dir = str(tmp_path)
    assert_matches_sql(
        repeated_passages(spark, data_dir), "words_after_repeats", data_dir
    )
