"""Detect licenses by the digest of their canonical text, in pure Spark SQL.

Copies of a license differ in case, punctuation, wrapping, comment markers, copyright lines and a
few spellings, none of which changes its terms. The text is normalized to remove these differences,
then hashed and looked up among the digests of known licenses. Any other change prevents a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    translate,
    trim,
    when,
)

from martwright.llm.texts import text_or_empty
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

# Maximum number of known license digests to broadcast (about 30 MB).
MAX_BROADCAST_DIGESTS = 200_000

# Uppercase Latin, Greek and Cyrillic letters. `translate` is as fast as `lower` and avoids the
# many seconds that `lower` spends building its lookup tables on each executor.
UPPERCASE_LETTERS = "".join(
    c for c in map(chr, range(0x530)) if c != c.lower() and len(c.lower()) == 1
)
LOWERCASE_LETTERS = "".join(map(str.lower, UPPERCASE_LETTERS))

# Maps spelling variants that are equivalent in a license to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {"copyright owner": "copyright holder"}

# Matches a copyright line: the word or symbol, followed by a symbol, year or placeholder. License
# terms that happen to start with "copyright notice" or "(c) you" do not match.
COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}©(]*+"
    r"(?:©|\(c\)\s*(?:\d{4}|copyright)|copyright\s*:?\s*(?:©|\(c\)|\d{4}|[<\[{]))"
)
# Longer lines are assumed to contain more than a copyright notice and are kept.
MAX_COPYRIGHT_LINE_BYTES = 200
RIGHTS_RESERVED_PHRASE = "all rights reserved"


def scan_licenses(documents: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Match each document (`doc_id`, `text`) against known licenses (`license_id`, `text`).

    The result has `doc_id`, the `digest` of the full canonical text, the `license_id` matching that
    text (the smallest id on a tie, null if none), and the sorted `license_ids` matching the full
    text or, as a fallback, its paragraphs and lines. Only digests are shuffled.

    Texts that are null, empty, or only punctuation and copyright lines get the digest of the empty
    string and match nothing. Known licenses with such a text or a null id are ignored. Long texts
    are never truncated. Rows with the same `doc_id` (including null) and digest produce one output
    row. Empty `documents` yields no rows, and other columns are ignored.
    """
    entries = _canonicalize_text(known_licenses, "license_id").filter(
        "license_id IS NOT NULL AND whole != ''"
    )
    catalogue = materialize(
        entries.select(_digest("whole").alias("part"), "license_id").distinct()
    )
    if catalogue.count() <= MAX_BROADCAST_DIGESTS:
        catalogue = broadcast(catalogue)

    segments = array_distinct(concat(array("whole"), "paragraphs", "lines"))
    digests = _canonicalize_text(documents, "doc_id").select(
        "doc_id", transform(segments, _digest).alias("digests")
    )
    candidates = digests.select(
        "doc_id",
        col("digests")[0].alias("digest"),
        posexplode_outer("digests").alias("place", "part"),
    )
    matched = lookup_join(candidates, catalogue, "part").filter(
        "place = 0 OR license_id IS NOT NULL"
    )
    full_match_ids = collect_set(when(col("place") == 0, col("license_id")))
    license_ids = when(size(full_match_ids) > 0, full_match_ids).otherwise(
        collect_set("license_id")
    )
    return matched.groupBy("doc_id", "digest").agg(
        array_min(full_match_ids).alias("license_id"),
        sort_array(license_ids).alias("license_ids"),
    )


def _canonicalize_text(df: DataFrame, key: str) -> DataFrame:
    """Return the canonical `lines`, `paragraphs` and full text (`whole`) for each row."""
    lowercased = translate(text_or_empty(), UPPERCASE_LETTERS, LOWERCASE_LETTERS)
    raw_lines = split(replace(lowercased, lit("&"), lit(" and ")), "\n")
    content_lines = F.filter(raw_lines, lambda line: ~_is_copyright_line(line))
    lines_df = df.select(
        key, transform(content_lines, _canonicalize_line).alias("lines")
    )

    # Drop "all rights reserved" as part of the copyright notice, unless it is the entire text.
    joined = _normalize_phrases(
        array_join(array_remove("lines", RIGHTS_RESERVED_PHRASE), " ")
    )
    paragraphs = array_remove(transform(split(joined, "  "), lambda p: trim(p)), "")
    paragraphs_df = lines_df.select(key, "lines", paragraphs.alias("paragraphs"))
    full_text = when(size("paragraphs") > 0, array_join("paragraphs", " "))
    return paragraphs_df.select(
        key,
        transform("lines", _normalize_phrases).alias("lines"),
        "paragraphs",
        coalesce(full_text, array_max("lines"), lit("")).alias("whole"),
    )


def _is_copyright_line(line: Column) -> Column:
    return (octet_length(line) <= MAX_COPYRIGHT_LINE_BYTES) & line.rlike(COPYRIGHT_LINE)


def _canonicalize_line(line: Column) -> Column:
    spelling_map = create_map(
        *[lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair]
    )
    words = split(line, r"[^\p{L}\p{M}\p{N}]+")
    normalized = transform(
        words, lambda w: when(w.isin(*EQUIVALENT_WORDS), spelling_map[w]).otherwise(w)
    )
    return trim(array_join(normalized, " "))


def _normalize_phrases(text: Column) -> Column:
    for phrase, canonical in EQUIVALENT_PHRASES.items():
        text = replace(text, lit(phrase), lit(canonical))
    return text


def _digest(text: Column | str) -> Column:
    return sha2(text, 256)
