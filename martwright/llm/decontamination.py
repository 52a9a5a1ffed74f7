"""Detect benchmark contamination in documents with a prefix-filtered set join in pure Spark SQL.

Each benchmark item is split into sliding word windows, and each window is a set of positional
shingles. A document span that contains all but `m` of them must contain one of any `m + 1`, so only
a window's `m + 1` rarest shingles (its prefix) are joined with the corpus (Chaudhuri, Ganti and
Kaushik, ICDE 2006). Each match gives a candidate start position. Candidates that extend past either
end of the document are dropped, and the rest are verified against the window word by word.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.steps import broadcast_if_small, materialize_with_cleanup
from martwright.operators.joins import lookup_join, union_all
from martwright.storage.scratch import materialize

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Estimated memory overhead per index row, excluding the window text.
INDEX_ROW_BYTES = 100


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Find the overlap of each document (`doc_id`, `text`) with a benchmark (`item_id`, `text`).

    Words are compared after ASCII lowercasing. An item shorter than `window_words` forms a single
    window. A window matches where at least `min_containment` of its shingles match by position; 1
    requires the same words in the same order. The result has `doc_id`, `text_hash`, `n_words`,
    `n_hit` (words covered by a match), `hit_spans` (`start` and exclusive `end`, as zero-based word
    offsets), the sorted `item_ids`, and `contaminated`, which is true if `n_hit` is positive and
    at least `min_hit_percent` percent of `n_words`.

    The index is broadcast to avoid shuffling the corpus. If it exceeds `max_index_bytes`, it is
    sharded and the corpus is scanned for each shard, which does not affect the result.

    Null and empty texts in either input have no words, and long texts are never truncated. Rows
    with the same `doc_id` (including null) and text produce one output row. Items are deduplicated,
    and an item with a null id produces hits but is omitted from `item_ids`. Ties in shingle
    frequency are broken by position. Empty `documents` yields no rows, and an empty `benchmark`
    yields no hits. Other columns are ignored.
    """
    if not (0 < min_containment <= 1 and 1 <= shingle_words <= window_words):
        raise ValueError(
            "needs 0 < min_containment <= 1 and 1 <= shingle_words <= window_words"
        )
    item_windows = materialize(_item_windows(benchmark, window_words))
    windows = _distinct_windows(item_windows, shingle_words, min_containment)
    row_bytes = octet_length("window") + INDEX_ROW_BYTES
    index_bytes, widths = windows.agg(
        F.sum(row_bytes * col("prefix_length")), collect_set("width")
    ).first()
    widths = sorted(widths) or [1]
    # Shingle frequencies only affect the candidate count, so skip costly lowercasing when counting.
    raw_corpus = _corpus_shingles(documents, col("text"), widths)
    corpus = _corpus_shingles(documents, _ascii_lower("text"), widths)

    n_shards = max(1, math.ceil((index_bytes or 0) / max_index_bytes))
    shards = [
        windows.filter(pmod(xxhash64("window"), n_shards) == i) for i in range(n_shards)
    ]
    indexes = (_build_prefix_index(shard, raw_corpus, max(widths)) for shard in shards)
    verified = union_all(
        *[
            materialize(_verify_candidates(_find_candidates(corpus, index)))
            for index in indexes
        ]
    )
    hits = lookup_join(verified, item_windows, "window", "inner")
    return _aggregate_by_document(
        union_all(hits, verified.filter("window IS NULL")), min_hit_percent
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        results = find_contamination(documents, benchmark, **options)
        return results.filter("contaminated").select("doc_id", "text_hash")

    contaminated = broadcast_if_small(
        materialize_with_cleanup(documents.sparkSession, find_contaminated_keys)
    )
    same_id = documents["doc_id"].eqNullSafe(contaminated["doc_id"])
    same_text = xxhash64(documents["text"]) == contaminated["text_hash"]
    return documents.join(contaminated, same_id & same_text, "left_anti")


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), SEPARATORS), "")


def _ascii_lower(col_name: str) -> Column:
    return translate(col_name, string.ascii_uppercase, string.ascii_lowercase)


def _hash_shingle(position: Column, width: Column, max_width: int) -> Column:
    return xxhash64(
        *[when(width > i, get("words", position + i)) for i in range(max_width)]
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", _split_words(_ascii_lower("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", col("start"), window_words), " ")
    exploded = items.select("item_id", "words", explode(starts).alias("start"))
    return (
        exploded.select("item_id", window.alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _distinct_windows(
    item_windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    n_shingles = col("length") - col("width") + 1
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("length", size(split("window", " ")))
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("needed", ceil(F.round(n_shingles * min_containment, 9)))
        .withColumn("prefix_length", n_shingles - col("needed") + 1)
    )


def _corpus_shingles(
    documents: DataFrame, text: Column, widths: list[int]
) -> DataFrame:
    """Return one row per word and shingle width, using position 0 for texts with no words.

    Everything from here through candidate generation runs in one whole-stage codegen loop, where
    `words` is referenced rather than copied. The outer explode stops Spark from tokenizing twice.
    """
    tokenized = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), _split_words(text).alias("words")
    )
    return (
        tokenized.select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn("place", coalesce("place", lit(0)))
        .withColumn("shingle_width", explode_outer(lit(widths)))
        .withColumn(
            "shingle", _hash_shingle(col("place"), col("shingle_width"), max(widths))
        )
        .select("doc_id", "text_hash", "words", "place", "shingle")
    )


def _build_prefix_index(
    windows: DataFrame, corpus: DataFrame, max_width: int
) -> DataFrame:
    """Index each window by its rarest shingles, ranked by frequency in the whole corpus."""
    offsets = sequence(lit(0), col("length") - col("width"))
    shingles = (
        windows.withColumn("words", split("window", " "))
        .withColumn("offset", explode(offsets))
        .withColumn("shingle", _hash_shingle(col("offset"), col("width"), max_width))
        .drop("words")
    )
    shingle_keys = broadcast(shingles.select("shingle").distinct())
    counts = materialize(
        corpus.join(shingle_keys, "shingle", "left_semi").groupBy("shingle").count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = lookup_join(shingles, counts, "shingle").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = ranked.filter("rank <= prefix_length")
    return prefixes.selectExpr(
        "shingle AS token", "offset", "window", "length", "width", "needed"
    )


def _find_candidates(corpus: DataFrame, index: DataFrame) -> DataFrame:
    """Find candidate spans (`stretch`) per window. Every text retains a row flagged `opens`."""
    start = col("place") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= size("words"))
    joined = corpus.join(
        broadcast(index), (col("shingle") == col("token")) & in_bounds, "left"
    )
    span_text = array_join(F.slice("words", start + 1, col("length")), " ")
    return joined.filter("window IS NOT NULL OR place = 0").select(
        *["doc_id", "text_hash", "window", "length", "width", "needed"],
        size("words").cast("bigint").alias("n_words"),
        expr("place = 0 AS opens"),
        start.alias("first_word"),
        # The explode blocks pushdown of the comparison into the join, which would break codegen.
        explode_outer(array(span_text)).alias("stretch"),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep `window` only where enough of its shingles match the candidate span by position."""

    def shingle_matches(position: Column) -> Column:
        return F.slice("found", position, col("width")) == F.slice(
            "sought", position, col("width")
        )

    positions = sequence(lit(1), col("length") - col("width") + 1)
    is_contained = size(F.filter(positions, shingle_matches)) >= col("needed")
    return (
        candidates.withColumns(
            {"found": split("stretch", " "), "sought": split("window", " ")}
        )
        .withColumn("window", when(is_contained, col("window")))
        .withColumn("last_word", col("first_word") + col("length") - 1)
        .filter("window IS NOT NULL OR opens")
        .select("doc_id", "text_hash", "n_words", "window", "first_word", "last_word")
    )


def _aggregate_by_document(matches: DataFrame, min_hit_percent: int) -> DataFrame:
    match_span = when(isnotnull("window"), struct("first_word", "last_word"))
    aggregated = matches.groupBy("doc_id", "text_hash", "n_words").agg(
        collect_set(match_span).alias("stretches"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = transform(
        "stretches", lambda s: sequence(s["first_word"], s["last_word"])
    )
    starts = F.filter("hit", lambda pos, i: ~get("hit", i - 1).eqNullSafe(pos - 1))
    ends = F.filter("hit", lambda pos, i: ~get("hit", i + 1).eqNullSafe(pos + 1))
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
    n_hit = size("hit").cast("bigint")
    return aggregated.withColumn(
        "hit", sort_array(array_distinct(flatten(hit_positions)))
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
