"""Tests for language identification against a reference PPM coder and on held-out documents."""

import math
from collections import Counter, defaultdict

import pytest

from martwright.llm.language_id import identify_languages, train_language_models
from martwright.llm.queries import document_languages, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_id, documents, make_prose

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne su ta ri vo pe du", "bb": "zé ka grü ot ish wy"}
TRAINING_ROWS = [
    (10 * i + n, make_prose(n, 150, SYLLABLES[lang]), lang)
    for i, lang in enumerate(SYLLABLES)
    for n in range(3)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for sample in training_texts:
        data = b" " * order + sample.encode()
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1
    data, bits = b" " * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for length in reversed(range(order + 1)):
            if counts := context_counts.get(data[i - length : i]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits += math.log2(total / (counts[data[i]] or len(counts)))
                if data[i] in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(90, None, "aa"), (91, "", "cc"), (92, "zzz", None)]
    return train_language_models(documents(spark, TRAINING_ROWS + invalid_rows, SCHEMA))


def test_code_lengths_match_reference_coder(spark, models):
    texts = [
        "k",
        "ka",
        "Q🎁 ka\x00",
        make_prose(50, 40),
        make_prose(51, 40, SYLLABLES["bb"]),
    ]
    predictions = index_by_id(
        identify_languages(documents(spark, enumerate(texts)), models)
    )
    for doc_id, text in enumerate(texts):
        bits = {
            lang: reference_code_length(
                [t for _, t, label in TRAINING_ROWS if label == lang], text, 4
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        probability = 1 / sum(
            2 ** (bits[best_lang] - code_length) for code_length in bits.values()
        )
        assert predictions[doc_id][1:] == (
            best_lang,
            pytest.approx(probability),
            pytest.approx(bits[best_lang]),
        )


def test_handles_edge_cases_and_empty_input(spark, models):
    df = documents(spark, EDGE_CASE_ROWS)
    predictions = identify_languages(
        df, models, keep=["doc_id", "score", "a.b"]
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and {
        row["a.b"] for row in predictions
    } == {"a.b"}
    assert {r.doc_id for r in predictions if r[2:] == ("und", 0, None)} == {1, 2, 3, 4}
    assert {r.lang_pred for r in predictions if r.doc_id in (5, 7, None)} == {"aa"}
    assert identify_languages(df.limit(0), models).isEmpty()


def test_breaks_ties_alphabetically_and_returns_und_without_training_data(spark):
    tied_df = documents(spark, [(1, "same", "y"), (None, "same", "x")], SCHEMA)
    for training_df, expected in (tied_df, ("x", 0.5)), (tied_df.limit(0), ("und", 0)):
        assert (
            identify_languages(tied_df, train_language_models(training_df)).first()[1:3]
            == expected
        )


def test_training_samples_whole_texts_up_to_byte_limit(spark):
    df = documents(spark, [(n, chr(65 + n) * 100, "x") for n in range(50)], SCHEMA)
    models = train_language_models(df, order=0, max_bytes_per_language=1_050)
    assert 5 <= len(models.trees["x"].levels[0].grams) <= 10


def test_held_out_documents_are_identified(spark, medium_dir):
    labels = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        document_languages(spark, medium_dir).join(labels, "doc_id").toPandas()
    )
    assert len(predictions) == labels.count() and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
