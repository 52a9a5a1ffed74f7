"""Tests for document quality ranking. Low-quality texts are deliberately corrupted test data."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import quality
from martwright.llm.quality_signals import compute_quality_signals
from martwright.llm.queries import document_quality, read_table
from martwright.llm.training import fit_logistic
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_id, documents, make_prose
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_prose(seed: int, n_corrupted: int) -> str:
    return " ".join(
        word + "###" * (i < n_corrupted)
        for i, word in enumerate(make_prose(seed, 99).split())
    )


def test_quality_signals_match_hand_computed_values():
    signals = compute_quality_signals(pa.array(["", "Go go go go go #1.\nno\nno", "x"]))
    assert {name: values[0] for name, values in signals.items() if values[0]} == {}
    expected = {
        "symbols": 1 / 24,
        "stuttered_words": 4 / 8,
        "repeated_words": 4 / 8,
        "repeated_triples": 1 / 6,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: signals[name][1] for name in expected} == pytest.approx(expected)


def test_fit_logistic_recovers_three_to_one_odds():
    [weight] = fit_logistic(
        np.array([[1.0], [-1.0]]), np.array([3.0, 1.0]), penalty=1e-9
    )
    assert np.exp(weight) == pytest.approx(3, rel=1e-3)


def test_training_on_adjacent_grade_pairs_ranks_all_grades(spark):
    docs_df = documents(
        spark, [(n, make_corrupted_prose(n, 30 * (n % 4))) for n in range(240)]
    )
    pairs = [(n, n + 1) for n in range(200) if n % 4 < 3] + [
        (0, 1),
        (None, 1),
        (0, 999),
    ]
    model = quality.train_quality(
        docs_df, make_df(spark, pairs, "winner bigint, loser bigint")
    )
    held_out = index_by_id(quality.rate_quality(docs_df.where("doc_id >= 200"), model))
    merits = np.array([held_out[n].merit for n in range(200, 240)]).reshape(-1, 4)
    assert (np.diff(merits) < 0).mean() >= 0.95

    edge_rows = quality.rate_quality(
        documents(spark, EDGE_CASE_ROWS), model, ["doc_id", "merit"]
    ).collect()
    assert len(edge_rows) == len(EDGE_CASE_ROWS) and len(set(edge_rows)) == len(
        set(EDGE_CASE_ROWS)
    )
    assert (
        np.isfinite([row.merit for row in edge_rows]).all()
        and dict(edge_rows)[1] == dict(edge_rows)[2]
    )


@pytest.mark.parametrize(
    ("share", "n_rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, n_rejected):
    merits = [-9.0, -1.0, 0.5, 0.5, 0.5, 0.52, 2.0, 3.0, 4.0, 80.0]
    rated_df = make_df(spark, enumerate(merits), "doc_id bigint, merit double")
    predictions = sorted(quality.apply_quantile_threshold(rated_df, share).collect())
    assert [row.predicted for row in predictions] == [0] * n_rejected + [1] * (
        10 - n_rejected
    )
    assert all(row.predicted == (row.score >= 0.5) for row in predictions)


def test_tuned_share_counts_unlabelled_rows_and_splits_between_classes(spark):
    rated_df = make_df(
        spark, enumerate([0.0, 1.0, 2.0, 8.0, 9.0]), "doc_id bigint, merit double"
    )
    labels_df = make_df(spark, [(1, 0), (1, 0), (2, None), (4, 1)], LABEL_SCHEMA)
    assert quality.tune_rejected_share(rated_df, labels_df) == 0.6


def test_preference_pair_count_is_bounded(spark):
    labels_df = make_df(spark, [(n, int(n >= 10)) for n in range(500)], LABEL_SCHEMA)
    pairs = quality.preferences_from_labels(labels_df, max_rows_per_label=50).collect()
    assert 100 <= len(pairs) <= 200
    assert {pair.loser for pair in pairs} == set(range(10)) and min(pairs).winner >= 10


@pytest.mark.parametrize("n_rows", [0, 2])
def test_accepts_all_documents_when_there_are_no_labels(spark, n_rows):
    docs_df = documents(spark, EDGE_CASE_ROWS[:n_rows])
    labels_df = make_df(spark, [], LABEL_SCHEMA)
    model = quality.train_quality(docs_df, quality.preferences_from_labels(labels_df))
    rated_df = quality.rate_quality(docs_df, model)
    predictions_df = quality.apply_quantile_threshold(
        rated_df, quality.tune_rejected_share(rated_df, labels_df)
    )
    assert [row.predicted for row in predictions_df.collect()] == [1] * n_rows


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    results = (
        document_quality(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() >= 0.9
