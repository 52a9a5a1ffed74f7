"""Tests for toxic passage detection. The toxic terms are made-up nonsense words."""

import itertools
import random

import pytest

from martwright.llm.queries import document_toxicity, read_table
from martwright.llm.segments import find_maximal_segments
from martwright.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    make_toxic_prose,
    make_prose,
)
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def reference_max_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides."""
    spans = itertools.combinations(range(start, end + 1), 2)
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    return [
        *reference_max_segments(scores, start, a),
        (a, b - 1),
        *reference_max_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_prose(n, 60) if n % 5 == 0 else make_prose(n, 60) for n in range(150)
    ]
    texts += [f"{make_toxic_prose(0, 60)} harmless bystander"] * 40
    labels = [(n, int(n % 5 == 0 or n >= 150)) for n in range(len(texts))]
    edge_case_labels = [(1, 0), (2, None), (None, 1), (999, 1), (500, 0)]
    docs_df = documents(spark, [*enumerate(texts), (500, None)])
    return train_toxicity(
        docs_df, make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_maximal_segments_match_recursive_reference():
    rng = random.Random(5)
    for _ in range(500):
        scores = rng.choices([-3, -2, -1, -1, 1, 2, 3], k=rng.randrange(16))
        prefix_sums = [0, *itertools.accumulate(scores)]
        gains = [
            (i, prefix_sums[i], prefix_sums[i + 1])
            for i, score in enumerate(scores)
            if score > 0
        ]
        actual = [
            (segment.first, segment.last) for segment in find_maximal_segments(gains)
        ]
        assert actual == reference_max_segments(scores, 0, len(scores))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Grobnax, zzyzt é GROBNAX zzyzt grobnax"
    second = "zzyzt grobnaxish zzyzt grobnax zzyzt"
    texts = [
        f"İ🎁 {first} {LONG_TEXT} {second}",
        "a harmless bystander, a harmless bystander",
    ]
    scored = index_by_id(score_toxicity(documents(spark, enumerate(texts)), model))
    assert [texts[0][p.start : p.end] for p in scored[0].toxicity.passages] == [
        first,
        second,
    ]
    assert [scored[n].toxicity.predicted for n in (0, 1)] == [1, 0]


def test_edge_case_rows_score_low_and_preserve_schema(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (20, make_toxic_prose(1000, 40))])
    scored = score_toxicity(docs_df, model, keep=["doc_id", "toxicity"]).collect()
    assert len({row.toxicity.score for row in scored if row.doc_id != 20}) == 1
    assert all(0 <= row.toxicity.score <= 1 for row in scored)

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.collect()) == to_multiset(
        row for row in docs_df.collect() if row.doc_id != 20
    )
    assert drop_toxic(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["none", "one class"])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, [(0, make_toxic_prose(0, 20))])
    model = train_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert score_toxicity(docs_df, model).first().toxicity[:2] == (0, 0)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    results = (
        document_toxicity(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert results.predicted[results.toxic == 1].mean() >= 0.7
    assert results.predicted[results.toxic == 0].mean() <= 0.03
