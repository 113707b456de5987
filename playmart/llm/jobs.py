"""Named jobs that apply one operator to all of ``documents.parquet`` in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, quality_rules
from playmart.llm.license_templates import MENTIONS
from playmart.llm.licenses import scan_licenses
from playmart.llm.packing import pack_documents
from playmart.llm.pii.detection import bootstrap_tagger, find_personal_data
from playmart.llm.pii.patterns import PATTERN_KINDS
from playmart.llm.quality_classifier import fit_classifier
from playmart.llm.sharding import assign_shards, build_slot_table, write_shards
from playmart.llm.simhash import near_duplicate_groups
from playmart.llm.vocabulary import TextEncoder, read_ranks, resolve_tokenizer_path
from playmart.runtime import materialize, new_scratch_path
from playmart.sources.folders import Folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Typical size of a Parquet row group, the unit of read parallelism.
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's documents, repartitioning a single small file that would otherwise use only one core."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    (file_info,) = Folder(spark, folder).matches("documents.parquet")
    is_small_file = not file_info.is_folder and file_info.size_bytes < _ROW_GROUP_BYTES
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_small_file
        else docs
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize quality rule results and return each document's metrics, failure bits and standard policy outcome."""
    results_df = quality_rules.apply_policy(_materialize_rule_results(spark, folder))
    results_df = results_df.withColumn("base_failed", ~quality_rules.MINIMAL.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(column for column in results_df.columns if column not in leading_cols),
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each rule in each quality policy filters out, and what disabling it would recover."""
    return quality_rules.compute_ablations(_materialize_rule_results(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on weak labels and return each document's score and prediction."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return (
        fit_classifier(docs)
        .classify(docs)
        .select("doc_id", "quality_score", "kept", "weak_label")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based matches."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    pii_df = find_personal_data(docs, bootstrap_tagger(docs))

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans(f'filter(spans, span -> span.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Write document shards to the shared folder and return the shard assignments read back from the output."""
    assigned_df = assign_shards(
        read_documents(spark, folder), build_slot_table(range(shards))
    )
    written_df = write_shards(assigned_df, new_scratch_path(spark, "shards"))
    return written_df.selectExpr(
        "doc_id", "shard", "slot", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_folder))
    decoded_df = bpe.decode(bpe.encode(read_documents(spark, folder), ranks), ranks)
    little_endian_ranks = {rank.to_bytes(4, "little"): rank for rank in ranks.values()}
    return bpe.decode(decoded_df, little_endian_ranks, "id_bytes").selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id among its near duplicates."""
    groups_df = near_duplicate_groups(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last license family mentions."""
    scanned_df = scan_licenses(read_documents(spark, folder).select("doc_id", "text"))
    mention_names = [template.name for template in MENTIONS]
    mentions = F.filter("matches", lambda match: match["template"].isin(mention_names))
    return scanned_df.withColumn("mentions", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    encoder = TextEncoder(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_folder))
    return pack_documents(read_documents(spark, folder), encoder.encode).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def _materialize_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        quality_rules.evaluate_rules(
            read_documents(spark, folder).select("doc_id", "text")
        ).drop("text")
    )
