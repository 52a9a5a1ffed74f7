"""Queries that run each corpus operator over a full table, given `(spark, data_dir)`."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from martwright.llm import quality
from martwright.llm.decontamination import find_contamination
from martwright.llm.html_extraction import extract_main_text
from martwright.llm.language_id import identify_languages, train_language_models
from martwright.llm.license_catalogue import bundled_licenses
from martwright.llm.licenses import scan_licenses
from martwright.llm.near_dedup import cluster_near_duplicates
from martwright.llm.piece_encoding import encode_pieces
from martwright.llm.piece_vocabulary import PieceVocabulary
from martwright.llm.pivot_search import build_pivot_table, search_top_k
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

PIECE_MODEL = "piece_bpe_32k.model"

# (number of folds, index of the held-out fold) for each classifier.
LANGUAGE_FOLD = (4, 2)
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (3, 1)

QUANTISATION_STEPS = 256
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on those that are not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, train_language_models(documents.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "code_bits")


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's top four segmentations and whether the best `decodes_exactly`."""
    documents = read_table(spark, data_dir, "documents")
    return encode_pieces(documents, load_piece_vocabulary(model_file), packed=True)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bundled licences and notices that each document matches or contains."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), bundled_licenses(spark)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, training on those not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, build_toxicity_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out(*TOXICITY_FOLD), "toxicity.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(single_spaced), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping words and benchmark items per document, with a digest of the item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of those that are not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    labels = _load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    model = quality.train_quality(documents, quality.preferences_from_labels(labels))
    scored = quality.rate_quality(documents, model)
    predictions = quality.apply_quantile_threshold(
        scored, quality.tune_rejected_share(scored, labels)
    )
    return predictions.select(
        "doc_id", _is_held_out(*QUALITY_FOLD), "score", "predicted", "merit"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""

    def quantise(component: Column) -> Column:
        scaled = QUANTISATION_STEPS * component.cast("double")
        return when(F.abs(scaled) < math.inf, floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search_top_k(build_pivot_table(vectors), queries)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging each cluster's representative as `is_kept`."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS is_kept")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_piece_vocabulary(model_file: str | None = None) -> PieceVocabulary:
    """Load the vocabulary from `model_file`, defaulting to `PIECE_MODEL` in `$TOKENIZER_DIR`."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return PieceVocabulary.load(model_file)


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*fold))
    return labels.select("doc_id", col(column).alias("label"))
