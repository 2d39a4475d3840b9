"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labels and the benchmark. Stage
output is materialized as Parquet and read back by the next stage, so an executor failure recomputes at most
one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from marketbars.llm.decontamination import drop_contaminated, find_overlaps
from marketbars.llm.packing import pack_pieces
from marketbars.llm.pseudonyms import replace_personal_data
from marketbars.llm.quality_classifier import filter_by_quality_score
from marketbars.llm.queries import (
    get_pseudonym_key,
    train_quality_classifier,
    build_training_pieces,
)
from marketbars.llm.simhash import drop_near_duplicates
from marketbars.llm.tables import read_corpus_table
from marketbars.plans.stages import stage
from marketbars.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents and texts with no words. Without labels, only the latter are dropped."""
    return filter_by_quality_score(docs, train_quality_classifier(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Duplicate rows and texts with no words also form groups."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, null texts and text lengths."""
    return replace_personal_data(docs, get_pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids, sequence and offset. Null or empty text yields only the EOS id."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces. Empty input yields no rows."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with stage(name):
            df = materialize(stage_fn(spark, df, sf_dir), name)
    return df
