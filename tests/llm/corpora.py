"""Small test corpora. All texts, words and defects are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.definitions import build_definition_sql
from tests.support import to_multiset, make_df

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = """
    score label words runs others toxicity passages n_words n_removed text_hash node class_id digest
    lang_pred merit piece_ids window lines distances rank kept_0 _0 _1 a.b c`d
""".split()


def make_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    words = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    return " ".join(word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in words)


def make_toxic_prose(seed: int, n_words: int) -> str:
    """Generate prose with four nonsense words inserted as placeholders for insults."""
    words = make_prose(seed, n_words).split()
    rng = random.Random(seed)
    for insult in ("zzyzt", "grobnax", f"grobnax{rng.choice('aeiou')}", "zzyzt"):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


# A text longer than any chunk, and a single word longer than most documents.
LONG_TEXT = make_prose(0, 400_000)
LONG_WORD = "ab" * 10_000

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 + 34"),
    (5, LONG_TEXT),
    (6, LONG_WORD),
    (7, make_prose(7, 80)),
    (7, make_prose(7, 80)),
    (8, "İß 🎁\x00 ▁ ΑΣ\r\n日本語"),
    (None, make_prose(9, 80)),
]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' own."""
    df = make_df(spark, rows, schema)
    extra_columns = [
        lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by the `key` column."""
    return {row[key]: row for row in df.collect()}


def assert_matches_sql(result: DataFrame, definition_name: str, data_dir: str) -> None:
    """Assert that the result's columns and rows match the SQL definition run on `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    expected = connection.sql(build_definition_sql(definition_name))
    assert result.columns == expected.columns
    assert to_multiset(result.collect()) == to_multiset(expected.fetchall())
