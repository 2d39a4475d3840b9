"""Corpus table schemas and reader, plus join and sampling helpers shared by the text operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.joins import JoinType, lookup_join, make_unique_column_name
from marketbars.schema import SEED
from marketbars.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def join_on_doc_id(docs: DataFrame, annotations: DataFrame, how: JoinType) -> DataFrame:
    """Join documents to a materialized annotations table on ``doc_id``, using null-safe equality.

    The document texts are not shuffled as long as the annotations are small enough to broadcast.
    """
    join_key = make_unique_column_name("id", docs, annotations)
    keyed_docs, keyed_annotations = (
        df.withColumn(join_key, F.struct("doc_id")) for df in (docs, annotations)
    )
    return lookup_join(
        keyed_docs, keyed_annotations.drop("doc_id"), [join_key], how, ["doc_id"]
    ).drop(join_key)


def deterministic_uniform(id_col: str = "doc_id") -> Column:
    """Return a uniform value in [0, 1) that depends only on ``id_col``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), id_col), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``deterministic_uniform`` values.

    Rows well above the expected cutoff are filtered out first, so tasks do not each send ``size`` rows.
    """
    fraction = (size + 10 * math.sqrt(size) + 10) / max(df.count(), 1)
    return (
        df.where(deterministic_uniform() < fraction)
        .orderBy(deterministic_uniform(), *df.columns)
        .limit(size)
    )
