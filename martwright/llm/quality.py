"""Rank documents by quality using a Bradley-Terry pairwise preference model.

A document's `merit` (its latent quality score) is a linear function of its features, and the
probability that one document is preferred to another is the sigmoid of the merit difference. The
weights are therefore fitted with logistic loss on feature differences. Merit is only meaningful
relative to other documents, so the acceptance threshold is a quantile over the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    xxhash64,
)

from martwright.llm.quality_signals import compute_quality_signals
from martwright.llm.texts import annotate, text_or_empty
from martwright.llm.training import (
    fit_logistic,
    sample_labels,
    sample_per_label,
    sigmoid,
)
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

# Piecewise-linear encoding: each signal yields one feature per interval between these quantiles,
# ramping from 0 to 1. This lets merit peak at typical values and stops outliers from dominating.
KNOT_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)

# Quantiles are exact after merit is floored to a multiple of this bin width.
MERIT_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Piecewise-linear model with one row of `knots` per signal and one weight per feature."""

    knots: np.ndarray
    weights: np.ndarray

    def merits(self, texts: pa.Array) -> np.ndarray:
        """Compute the merit of each text."""
        return (
            _build_features(_build_signal_matrix(texts), self.knots) * self.weights
        ).sum(axis=1)


def preferences_from_labels(
    labels: DataFrame, max_rows_per_label: int = 5_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (`winner`, `loser`) id pairs in which `label` 1 is preferred to `label` 0.

    Samples at most `max_rows_per_label` ids per label. Each majority-class id appears in
    `pairs_per_doc` random pairs, far fewer than in a cross join. Returns no pairs if only one
    label is present.
    """
    sampled = sample_labels(labels, max_rows_per_label).toPandas()
    class_ids = [
        np.sort(sampled["doc_id"][sampled["label"] == label].to_numpy())
        for label in (1, 0)
    ]
    n_pairs = (
        pairs_per_doc * max(map(len, class_ids)) if all(map(len, class_ids)) else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (rng.permutation(np.resize(ids, n_pairs)) for ids in class_ids)
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def train_quality(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a quality model on preferences (`winner`, `loser`) between documents (`doc_id`, `text`).

    Uses at most `max_pairs` distinct pairs, sampled by hash. Pairs with a null or unknown id are
    ignored, null text is treated as empty, and signals are averaged across rows with the same id.
    If there are no pairs, all merits are 0.
    """
    pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = pairs.withColumns({"doc_id": xxhash64("winner", "loser"), "label": lit(1)})
    pairs = materialize(
        sample_per_label(pairs, max_pairs, lit(1)).select("winner", "loser")
    )
    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    train_docs = documents.select("doc_id", "text").join(
        broadcast(ids), "doc_id", "left_semi"
    )

    signal_names = list(compute_quality_signals(pa.array([""])))
    schema = ", ".join(f"{name} double" for name in signal_names)
    signals_df = annotate(
        train_docs,
        [text_or_empty()],
        lambda t: _build_signal_matrix(t).T,
        schema,
        ["doc_id"],
    )
    signals_pdf = (
        signals_df.groupBy("doc_id").avg(*signal_names).toPandas().set_index("doc_id")
    )
    pairs_pdf = pairs.toPandas().sort_values(["winner", "loser"])
    winners, losers = (
        signals_pdf.index.get_indexer(pairs_pdf[side]) for side in ("winner", "loser")
    )
    is_matched = (winners >= 0) & (losers >= 0)

    values = (
        signals_pdf.to_numpy(float)
        if is_matched.any()
        else np.zeros((1, len(signal_names)))
    )
    knots = np.quantile(values, KNOT_QUANTILES, axis=0).T
    features = _build_features(values, knots)
    differences = features[winners[is_matched]] - features[losers[is_matched]]
    return QualityModel(
        knots, fit_logistic(differences, np.ones(len(differences)), penalty)
    )


def rate_quality(
    documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return a materialized DataFrame with each row's `keep` columns and the `merit` of its `text`.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are preserved, and
    empty input yields empty output. Columns not in `keep` are dropped.
    """

    def score_chunk(texts: pa.Array) -> list[np.ndarray]:
        return [model.merits(texts)]

    return materialize(
        annotate(documents, [text_or_empty()], score_chunk, "merit double", keep)
    )


def tune_rejected_share(scored: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all scored rows to reject that best matches each `doc_id`'s `label`.

    Ties go to the cutoff nearest the middle of the tied range. Returns 0 if there are no labels.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    histogram = _build_merit_histogram(
        lookup_join(scored.select("doc_id", "merit"), doc_labels, "doc_id"),
        *[count_if(col("label") == label).alias(f"label_{label}") for label in (0, 1)],
    )
    if not histogram[["label_0", "label_1"]].any(axis=None):
        return 0.0
    gain = np.append(0, (histogram["label_0"] - histogram["label_1"]).cumsum())
    fractions = np.append(0, histogram["n"].cumsum()) / histogram["n"].sum()
    bins = histogram["step"].to_numpy()
    cutoffs = (np.append(bins[0], bins) + np.append(bins, bins[-1])) / 2
    best = np.flatnonzero(gain == gain.max())
    return float(
        fractions[best[np.abs(cutoffs[best] - cutoffs[best[[0, -1]]].mean()).argmin()]]
    )


def apply_quantile_threshold(scored: DataFrame, rejected_share: float) -> DataFrame:
    """Add `score` and `predicted`, where `predicted` is 0 for the bottom `rejected_share` by merit.

    `score` is the probability of being preferred to a document exactly at the threshold, so
    `predicted` is 1 when `score >= 0.5`. Documents tied at the quantile are all accepted.
    """
    histogram = _build_merit_histogram(scored)
    bins = histogram["step"].to_numpy()
    cum_counts = histogram["n"].cumsum().to_numpy()
    threshold = 0.0
    if len(bins):
        n_rejected = np.searchsorted(
            cum_counts / cum_counts[-1], rejected_share, "right"
        )
        padded = np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2])
        threshold = float(
            MERIT_BIN_WIDTH * (padded[n_rejected] + 1 + padded[n_rejected + 1]) / 2
        )
    score = sigmoid(col("merit") - threshold)
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _build_merit_histogram(scored: DataFrame, *extra_aggs: Column) -> pd.DataFrame:
    """Collect row counts per merit bin. Features are in [0, 1], so weights bound the bin count."""
    by_bin = scored.groupBy(floor(col("merit") / MERIT_BIN_WIDTH).alias("step"))
    return by_bin.agg(count("*").alias("n"), *extra_aggs).toPandas().sort_values("step")


def _build_signal_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_quality_signals(texts).values()))


def _build_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    ramps = (signals[:, :, None] - knots[:, :-1]) / np.maximum(np.diff(knots), 1e-9)
    return (ramps.clip(0, 1) * (np.diff(knots) > 0)).reshape(len(signals), -1)
