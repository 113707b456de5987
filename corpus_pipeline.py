"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes all rows of ``docs``. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.frames import restore_columns, stash_columns
from playmart.llm.jobs import TOKENIZER_FILE, read_documents
from playmart.llm.packing import pack_documents
from playmart.llm.pii.detection import bootstrap_tagger, redact
from playmart.llm.quality_classifier import fit_classifier
from playmart.llm.quality_rules import STANDARD, evaluate_rules
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.vocabulary import TextEncoder, resolve_tokenizer_path
from playmart.runtime import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the standard policy. Null and empty texts are dropped; duplicates get the same result."""
    return restore_columns(
        evaluate_rules(stash_columns(docs)).filter(STANDARD.keeps()), docs
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows the quality classifier accepts. Null and empty texts are dropped; duplicates get the same result.

    The classifier is trained on the dataset's raw documents because rule filtering leaves too few negative examples.
    """
    classifier = fit_classifier(read_documents(spark, sf_dir))
    return restore_columns(
        classifier.classify(stash_columns(docs)).filter("kept"), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form one cluster, as do exact duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars`` for modified texts. All rows are kept, and null texts stay null."""
    return redact(docs, bootstrap_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the segments with token ids. Null text counts as empty."""
    segments_df = pack_documents(
        docs, TextEncoder(resolve_tokenizer_path(TOKENIZER_FILE)).encode
    )
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
