"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

A *pattern* is a string with a wildcard either replacing one character or inserted at one position.
Two distinct strings are at edit distance 1 if and only if they share a pattern. All strings with
the same pattern are therefore connected, and an edge from each to the first is sufficient.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr

from martwright.operators.joins import lookup_join


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs at edit distance 1.

    `texts` has a unique `node` for each distinct `scope` and non-empty `text`. Strings are only
    matched within a scope. An edit inserts, deletes or replaces one code point.
    """
    fingerprint_count = count("*").over(Window.partitionBy("fingerprint"))
    candidates = (
        _hash_edit_patterns(texts)
        .withColumn("alike", fingerprint_count)
        .filter("alike > 1")
    )

    # Fingerprints can collide, so verify the few candidates by comparing their actual patterns.
    patterns = lookup_join(candidates, texts, "node", "inner").selectExpr(
        "node",
        "scope",
        "left(text, kept_left) AS head",
        "right(text, kept_right) AS tail",
    )
    min_node = F.min("node").over(Window.partitionBy("scope", "head", "tail"))
    return patterns.select(min_node.alias("a"), col("node").alias("b")).filter("a != b")


def _hash_edit_patterns(texts: DataFrame) -> DataFrame:
    """Return each pattern's hash and the prefix and suffix lengths around its wildcard.

    Prefix characters are hashed with their offset from the start, suffix characters with their
    offset from the end, and all are combined by XOR. Running XORs thus hash every pattern of a
    string in time linear in its length.
    """
    chars = texts.repartition("node").selectExpr(
        "node",
        "xxhash64(scope) AS scope_hash",
        "char_length(text) AS length",
        "posexplode(split(text, '')) AS (place, letter)",
    )
    hashed = chars.selectExpr(
        "*",
        "length - place - 1 AS rest",
        "xxhash64(letter, place) AS from_start",
        "xxhash64(letter, place - length) AS from_end",
    )
    node_window = Window.partitionBy("node").orderBy("place")
    running_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leading_wildcard_hash = (
        bit_xor("from_end").over(full_window).bitwiseXOR(col("scope_hash"))
    )
    running_xor = bit_xor(expr("from_start ^ from_end")).over(running_window)
    pattern_hashes = hashed.withColumn(
        "gap_after", leading_wildcard_hash.bitwiseXOR(running_xor)
    ).selectExpr(
        "node",
        """stack(3,
               gap_after, place + 1, rest,
               gap_after ^ from_start, place, rest,
               IF(place = 0, gap_after ^ from_start ^ from_end, NULL), 0, length
           ) AS (fingerprint, kept_left, kept_right)""",
    )
    return pattern_hashes.filter("fingerprint IS NOT NULL")
