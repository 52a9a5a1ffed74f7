"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages except the last preserve their input columns, regardless of name.
Null and empty texts pass every filter, but deduplication keeps only the first empty text and one
copy of each duplicate row. Texts are never truncated, ties are broken by the smallest id, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.near_dedup import drop_near_duplicates
from martwright.llm.piece_encoding import encode_pieces
from martwright.llm.queries import (
    load_piece_vocabulary,
    read_table,
    build_toxicity_model,
)
from martwright.llm.steps import materialize_with_cleanup
from martwright.llm.substring_dedup import strip_repeated_passages
from martwright.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the `labels` table."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return strip_repeated_passages(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the text overlaps the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with the piece ids of its best segmentation."""
    passthrough_cols = [name for name in docs.columns if name != "text"]
    return encode_pieces(
        docs, load_piece_vocabulary(), keep=passthrough_cols, packed=True
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", remove_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage reads the previous stage's Parquet output, which is deleted after use.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    *cleaning_stages, (_, final_stage) = STAGES
    return final_stage(spark, run_stages(cleaning_stages), sf_dir)
