"""Queries that run the corpus operators on the tables in a data directory. Each takes ``(spark, data_dir)``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.archive_reader import resolve_revisits
from marketbars.llm.archive_writer import extract_page_id, write_web_archives
from marketbars.llm.attention import AttentionModel
from marketbars.llm.decontamination import find_overlaps, report_contamination
from marketbars.llm.licenses import with_licenses
from marketbars.llm.packing import tokenize_and_chunk, pack_pieces
from marketbars.llm.pseudonyms import with_pseudonyms
from marketbars.llm.quality_classifier import (
    MIN_SCORE,
    fit_quality_model,
    is_held_out,
    with_quality_score,
)
from marketbars.llm.quality_rules import BASE_STATISTICS, evaluate_quality_rules
from marketbars.llm.simhash import group_near_duplicates
from marketbars.llm.tables import read_corpus_table
from marketbars.llm.token_files import write_token_files
from marketbars.llm.tokenization import ids_checksum, resolve_tokenizer_path
from marketbars.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.marketbars.pseudonyms.secret"
_DEMO_KEY = "public demonstration key"

PACKING_END_ID = 0
TOKEN_FILE_END_ID = 2


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so a public key is used and anyone can undo the pseudonyms",
        PSEUDONYM_KEY_SETTING,
    )
    return _DEMO_KEY


def train_quality_classifier(docs: DataFrame, data_dir: str) -> AttentionModel:
    """Train the quality classifier on ``docs``, excluding the holdout set."""
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the default tokenizer and split them into pieces for packing."""
    return tokenize_and_chunk(docs, resolve_tokenizer_path(), PACKING_END_ID)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared or quoted in each document."""
    scanned_docs = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_docs.select(
        "doc_id", "license", "dice", F.array_join("licenses", ",").alias("licenses")
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the count and types of PII values replaced."""
    pseudonymized_docs = with_pseudonyms(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("pseudonyms")), ",")
    return pseudonymized_docs.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_replaced"), kinds.alias("kinds")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as web archive packages, then read them back and return record and payload metadata."""
    archives = write_web_archives(
        read_corpus_table(spark, data_dir, "pages"),
        new_scratch_path(spark, "web-archives"),
    )
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        archives.records()
        .withColumns(payload_columns)
        .select("record_id", "record_type", "refers_to", *payload_columns)
    )
    return resolve_revisits(materialize(records, "records"), payload_columns).select(
        extract_page_id("record_id").alias("page_id"),
        *payload_columns,
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted_label = (F.col("score") >= MIN_SCORE).cast("int")
    scored_docs = with_quality_score(docs, train_quality_classifier(docs, data_dir))
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clustered_docs = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clustered_docs.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return pack_pieces(
        build_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return report_contamination(
        docs, find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the isolation forest."""
    results = evaluate_quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return results.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "anomaly_score"
    )


def export_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back and return each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    files = write_token_files(
        docs,
        new_scratch_path(spark, "token-files"),
        resolve_tokenizer_path(),
        TOKEN_FILE_END_ID,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", ids_checksum("token_ids").alias("ids_crc32")
    )
