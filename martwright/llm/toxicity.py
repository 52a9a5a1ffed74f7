"""Detect toxic passages as maximal scoring segments (Karlin and Altschul, 1990 and 1993).

Each word is scored by the log-odds of its token in toxic versus clean text, with a Dirichlet prior.
Tokens strongly associated with toxicity form a lexicon. All other tokens are pooled and share one
slightly negative score. A linear scan then finds every maximal segment, regardless of text length.
Segment scores in clean text follow an extreme-value distribution, which is fitted to give each
segment a p-value adjusted for text length. A document's significant segments are aggregated into
features, which logistic regression calibrates to a probability. Both the distribution and the
calibration are fitted on out-of-fold scores of the training texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    pmod,
    struct,
    transform,
    when,
)

from martwright.llm import ragged
from martwright.llm.segments import find_maximal_segments
from martwright.llm.texts import (
    annotate,
    map_chunks,
    alias_passthrough_columns,
    text_or_empty,
)
from martwright.llm.training import fit_logistic, sample_labels, sigmoid
from martwright.llm.words import (
    ALPHANUMERIC,
    LOW_BYTE_MASKS,
    Words,
    mix64,
    sequence_hashes,
)
from martwright.storage.scratch import materialize, scratch_scope

# A word's tokens are the full word and its prefixes of these byte lengths, which generalise to
# unseen word forms. The longest token found in the lexicon determines the score.
STEM_BYTES = (4, 5, 6, 7, 8)

# A token is counted once per distinct word containing it, capped at this value per document so
# that a single document cannot make a token toxic.
MAX_TOKEN_COUNT_PER_DOCUMENT = 5

# Dirichlet prior pseudocount per token, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0

# A lexicon token must be at least this many times more likely in toxic text, and significant
# enough that fewer than one false positive is expected across all tokens.
MIN_ODDS = 8.0

N_FOLDS = 5

# Shingle size in words. Texts with the same minimum shingle hash are treated as duplicates.
FAMILY_WORDS = 3

CALIBRATION_PENALTY = 0.1

PASSAGES_SCHEMA = """
    n_words bigint,
    passages array<struct<start: bigint, end: bigint, n_hits: bigint, score: double>>
"""


@dataclass(frozen=True)
class Lexicon:
    """Token hashes with their log-odds, plus the log-odds of out-of-vocabulary words (`ordinary`).

    Row `i` of `log_odds` is trained with fold `i` held out, and the last row is trained on all
    folds. NaN indicates insufficient evidence.
    """

    tokens: np.ndarray
    log_odds: np.ndarray
    ordinary: float

    def word_scores(self, words: Words, folds: np.ndarray) -> np.ndarray:
        """Return the log-odds of each word. `folds` selects the `log_odds` row for each text."""
        scores = np.full(len(words.starts), self.ordinary)
        word_folds = np.repeat(folds, words.counts)
        for word_idx, tokens in _extract_tokens(words):
            token_idx = (
                pc.index_in(tokens, pa.array(self.tokens)).fill_null(-1).to_numpy()
            )
            word_idx = word_idx[token_idx >= 0]
            token_idx = token_idx[token_idx >= 0]
            token_scores = self.log_odds[word_folds[word_idx], token_idx]
            scores[word_idx] = np.where(
                np.isnan(token_scores), scores[word_idx], token_scores
            )
        return scores

    def passages(self, texts: pa.Array, folds: pa.Array) -> list:
        """Return each text's word count and its maximal segments, with character offsets."""
        words = _split_words(texts)
        scores = self.word_scores(words, folds.to_numpy())
        continuation_offsets = np.flatnonzero(words.texts.values >> 6 == 2)

        def count_chars(start: int, end: int) -> int:
            n_continuations = np.searchsorted(continuation_offsets, (start, end))
            return end - start - (n_continuations[1] - n_continuations[0])

        segments: list[list] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(ragged.sums(scores > 0, words.bounds)):
            first_word = words.bounds[text_idx]
            text_offset = words.texts.offsets[text_idx]
            text_scores = scores[first_word : words.bounds[text_idx + 1]]
            cumulative = np.append(0, np.cumsum(text_scores))
            hits = np.flatnonzero(text_scores > 0)
            steps = zip(
                range(len(hits)),
                cumulative[hits].tolist(),
                cumulative[hits + 1].tolist(),
            )
            for first, last, sum_before, sum_after in find_maximal_segments(steps):
                start = count_chars(text_offset, words.starts[first_word + hits[first]])
                end = count_chars(text_offset, words.ends[first_word + hits[last]])
                segments[text_idx].append(
                    (start, end, last - first + 1, sum_after - sum_before)
                )
        return [words.counts, segments]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores.

    A clean text of `n` words is expected to have `rate * n * exp(-decay * s)` segments above `s`.
    """

    rate: float
    decay: float
    significance: float

    def assess(self, df: DataFrame) -> DataFrame:
        """Add a `p_value` to `passages`, keep the significant ones, and compute `evidence`.

        The features in `evidence` are an intercept and two log1p-scaled totals over the significant
        passages: `-ln(p_value)` (that of the best segment if none is significant), and the hits
        after the first in each passage, since a single word is often a false positive.
        """

        def with_p_value(passage: Column) -> Column:
            expected = self.rate * col("n_words") * exp(-self.decay * passage["score"])
            return passage.withField(
                "p_value", greatest(-expm1(-expected), lit(1e-300))
            )

        significant = F.filter("passages", lambda p: p["p_value"] <= self.significance)
        total = aggregate(significant, lit(0.0), lambda acc, p: acc - ln(p["p_value"]))
        neg_log_p = greatest(total, -ln(array_min("passages.p_value")))
        extra_hits = aggregate(
            significant, lit(0.0), lambda acc, p: acc + p["n_hits"] - 1
        )
        features = array(lit(1.0), log1p(neg_log_p), log1p(extra_hits))
        p_values_df = df.withColumn("passages", transform("passages", with_p_value))
        return p_values_df.withColumns({"passages": significant, "evidence": features})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and the calibration weights."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    weights: tuple[float, float, float]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 20_000,
    max_tokens: int = 100_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `label` (1 toxic, 0 clean).

    Training uses at most `max_rows_per_label` full documents per label, and the lexicon is limited
    to the `max_tokens` most significant tokens. Near-duplicates and repeated rows are deduplicated.
    Null labels are ignored and null texts are treated as empty. If either class has no words, the
    lexicon is empty and every text scores 0.
    """
    with scratch_scope():
        label_sample = broadcast(sample_labels(labels, max_rows_per_label))
        sample = _deduplicate_sample(
            documents.select("doc_id", "text").join(label_sample, "doc_id")
        )
        lexicon = _learn_lexicon(sample, max_tokens)
        inputs = [col("text"), col("fold")]
        annotated = annotate(
            sample, inputs, lexicon.passages, PASSAGES_SCHEMA, ["label", "weight"]
        )
        annotated = materialize(annotated)
        null_dist = _fit_extreme_value_law(annotated.where("label = 0"), significance)
        if not len(lexicon.tokens):
            return ToxicityModel(lexicon, null_dist, (-math.inf, 0.0, 0.0))
        return ToxicityModel(
            lexicon, null_dist, _fit_calibration(null_dist.assess(annotated))
        )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row's `text`, returning its `keep` columns and a `toxicity` struct.

    The struct contains `score` (the probability of being toxic), `predicted` (1 if the score is at
    least `threshold`), `n_words`, and the significant `passages`. Each passage has zero-based
    character offsets `start` and `end` (exclusive), `n_hits` (words matching the lexicon), `score`
    and `p_value`. Ties between segments are broken in favour of the shorter one.

    Null and empty texts get no passages and the minimum score. Texts are scored independently and
    never truncated: duplicate rows give duplicate results, and empty input gives empty output.
    Columns not in `keep` are dropped, and a `keep` column named `toxicity` is overwritten.
    """
    keep_cols = [name for name in keep if name.lower() != "toxicity"]
    return _score_documents(documents, model, threshold, keep_cols).toDF(
        *keep_cols, "toxicity"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    scored = _score_documents(documents, model, threshold, documents.columns)
    return (
        scored.where("toxicity.predicted = 0").drop("toxicity").toDF(*documents.columns)
    )


def _score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float, keep: Sequence[str]
) -> DataFrame:
    passthrough = alias_passthrough_columns(keep)
    texts = documents.select(*passthrough.values(), text_or_empty().alias("text"))
    inputs = [col("text"), lit(N_FOLDS)]
    annotated = annotate(
        texts, inputs, model.lexicon.passages, PASSAGES_SCHEMA, list(passthrough)
    )
    score = sigmoid(
        sum(weight * col("evidence")[i] for i, weight in enumerate(model.weights))
    )
    predicted = (score >= threshold).cast("int").alias("predicted")
    toxicity = struct(score.alias("score"), predicted, "n_words", "passages")
    return model.law.assess(annotated).select(*passthrough, toxicity.alias("toxicity"))


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC)


def _extract_tokens(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, token hashes) per prefix length, ascending, then for full words."""
    prefixes = words.texts.eights()[words.starts]
    lengths = words.ends - words.starts
    stems = []
    for size in STEM_BYTES:
        word_idx = np.flatnonzero(lengths > size)
        stems.append(
            (word_idx, mix64(prefixes[word_idx] & LOW_BYTE_MASKS[size]).view(np.int64))
        )
    return [*stems, (np.arange(len(prefixes)), words.hashes().view(np.int64))]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label by MinHash, and assign each document a fold.

    Duplicates of one toxic text would otherwise make all of its rare words look toxic.
    """

    def compute_minhash(texts: pa.Array) -> list[np.ndarray]:
        words = _split_words(texts)
        shingle_sizes = np.minimum(words.counts, FAMILY_WORDS)
        counts = words.counts - shingle_sizes + 1
        starts = ragged.ranges(words.bounds[:-1], counts)
        hashes = sequence_hashes(
            words.hashes(), starts, np.repeat(shingle_sizes, counts)
        )
        return [
            np.minimum.reduceat(hashes, ragged.bounds_from_lengths(counts)[:-1]).view(
                np.int64
            )
        ]

    sample = sample.withColumn("text", text_or_empty())
    sample = annotate(
        sample, [col("text")], compute_minhash, "family bigint", sample.columns
    )
    first_doc = F.min(struct("doc_id", "text", "weight")).alias("first")
    deduplicated = (
        sample.groupBy("label", "family").agg(first_doc).select("label", "first.*")
    )
    return materialize(deduplicated.withColumn("fold", pmod(F.hash("doc_id"), N_FOLDS)))


def _count_tokens(texts: pa.Array, labels: pa.Array, folds: pa.Array) -> list:
    words = _split_words(texts)
    token_groups = _extract_tokens(words)
    word_idx, tokens = map(np.concatenate, zip(*token_groups))
    text_idx = ragged.parent_indices(words.counts)
    is_first = np.zeros(len(text_idx), bool)
    is_first[np.unique(token_groups[-1][1] + text_idx, return_index=True)[1]] = True

    pairs = pa.table({"token": tokens, "text": text_idx[word_idx]}).filter(
        is_first[word_idx]
    )
    counts = pairs.group_by(["token", "text"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    token, text, n = (
        counts[name].to_numpy() for name in ("token", "text", "count_all")
    )
    return [
        token,
        labels.take(text),
        folds.take(text),
        np.minimum(n, MAX_TOKEN_COUNT_PER_DOCUMENT),
    ]


def _learn_lexicon(sample: DataFrame, max_tokens: int) -> Lexicon:
    def count_excluding_each_fold(label: int) -> Column:
        filters = [
            (col("label") == label) & (col("fold") != i) for i in range(N_FOLDS + 1)
        ]
        return array(
            [F.sum(when(condition, col("n")).otherwise(0)) for condition in filters]
        )

    schema = "token bigint, label int, fold int, n int"
    counts = materialize(
        map_chunks(sample.select("text", "label", "fold"), _count_tokens, schema)
        .groupBy("token")
        .agg(
            count_excluding_each_fold(1).alias("toxic"),
            count_excluding_each_fold(0).alias("clean"),
        )
    )
    fold_counts = [(col("toxic")[i], col("clean")[i]) for i in range(N_FOLDS + 1)]
    n_toxic, n_clean, n_tokens = counts.agg(
        *map(F.sum, fold_counts[-1]), count("*")
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon(np.empty(0, np.int64), np.empty((len(fold_counts), 0)), 0.0)
    toxic_share = n_toxic / (n_toxic + n_clean)

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        """Return the log-likelihood ratio against equal token frequency in both classes."""
        terms = (toxic, toxic_share), (clean, 1 - toxic_share)
        return sum(
            when(n > 0, n * ln(n / (toxic + clean) / p)).otherwise(0) for n, p in terms
        )

    def log_odds(toxic: Column, clean: Column) -> Column:
        odds = (toxic / toxic_share + PRIOR_COUNT) / (
            clean / (1 - toxic_share) + PRIOR_COUNT
        )
        is_significant = (odds >= MIN_ODDS) & (
            log_likelihood_ratio(toxic, clean) >= math.log(n_tokens)
        )
        return when(is_significant, ln(odds))

    scores = {f"log_odds_{i}": log_odds(*pair) for i, pair in enumerate(fold_counts)}
    table = (
        counts.withColumns(scores | dict(zip(("toxic", "clean"), fold_counts[-1])))
        .dropna("all", subset=list(scores))
        .orderBy(log_likelihood_ratio(col("toxic"), col("clean")).desc(), "token")
        .limit(max_tokens)
        .toArrow()
    )
    oov_toxic = n_toxic - table["toxic"].to_numpy().sum() + PRIOR_COUNT * toxic_share
    oov_clean = (
        n_clean - table["clean"].to_numpy().sum() + PRIOR_COUNT * (1 - toxic_share)
    )
    return Lexicon(
        table["token"].to_numpy(),
        np.array([table[name].to_numpy() for name in scores]),
        min(0.0, math.log(oov_toxic / n_toxic) - math.log(oov_clean / n_clean)),
    )


def _fit_extreme_value_law(clean_df: DataFrame, significance: float) -> ExtremeValueLaw:
    """Fit the tail of clean segment scores, adding a pseudo-segment with theoretical decay 1."""
    min_score = math.log(MIN_ODDS)
    excess = aggregate(
        "passages", lit(0.0), lambda acc, p: acc + p["score"] - min_score
    )
    totals = clean_df.agg(
        F.sum(F.size("passages")), F.sum(excess), F.sum("n_words")
    ).first()
    n_segments, total_excess, n_words = (1 + (total or 0) for total in totals)
    decay = min(1.0, n_segments / total_excess)
    return ExtremeValueLaw(
        n_segments * math.exp(decay * min_score) / n_words, decay, significance
    )


def _fit_calibration(features_df: DataFrame) -> tuple[float, float, float]:
    """Fit logistic regression weights, constraining all but the intercept to be non-negative."""
    pdf = features_df.select("label", "weight", "evidence").toPandas()
    signed_features = np.stack(pdf["evidence"]) * (2 * pdf[["label"]].to_numpy() - 1)
    sample_weights = (pdf["weight"] / pdf["weight"].mean()).to_numpy()
    while (coefs := fit_logistic(signed_features, sample_weights, CALIBRATION_PENALTY))[
        1:
    ].min() < 0:
        signed_features[:, 1 + coefs[1:].argmin()] = 0
    return tuple(coefs.tolist())
