"""Parquet storage for a tokenized corpus, with random access by document or token range.

``tokens/`` has one row per document, sorted by ascending ``doc_id`` within and across files. Token ids
are a list column, so metadata queries do not read them. Row groups and pages are small, and page
indexes let filters on ``doc_id`` or token position skip non-matching pages. ``shards/`` has one row
per file, giving its starting token offset in the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import lengths_to_offsets
from marketbars.llm.tokenization import map_encoded
from marketbars.operators.joins import lookup_join
from marketbars.session import create_small_dataframe, get_partition_count

_TOKENS_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings for token files.

    ``dictionary`` encoding uses the fewest bits per id. ``delta`` pages can be read without a dictionary page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        uses_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": uses_dictionary,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # By default, Parquet checks sizes at most once every 100 rows, and these rows can be very large.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    layout: FileLayout = FileLayout(),
) -> "TokenFiles":
    """Tokenize each document in full, append ``eos_id``, and write the token ids to a new folder.

    A null or empty text produces only ``eos_id``. Null ``doc_id`` values sort first, ties are broken by a
    hash of the text, and duplicate rows are kept. One file is written per shuffle partition. Sorting
    happens before tokenization because the texts are smaller than their token ids.
    """
    spark = docs.sparkSession
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(
        get_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sharded = sorted_texts.withColumn("shard", F.spark_partition_id())
    encoded = map_encoded(
        sharded, tokenizer_path, eos_id, _with_positions, _TOKENS_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    tokens_df = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")
    shard_sizes = dict(sorted(tokens_df.groupBy("shard").sum("n_tokens").collect()))
    shards = zip(
        shard_sizes, accumulate(shard_sizes.values(), initial=0), shard_sizes.values()
    )
    create_small_dataframe(spark, shards, _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )
    return TokenFiles(spark, folder)


def _with_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        token_counts = batch["token_ids"].value_lengths().cast(pa.int64())
        offsets = next_offset + lengths_to_offsets(token_counts.to_numpy())
        next_offset = offsets[-1]
        yield batch.add_column(2, "start_in_shard", pa.array(offsets[:-1])).add_column(
            3, "n_tokens", token_counts
        )


class TokenFiles:
    """Reader for the output of ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` and column pruning are pushed down to the Parquet scan.
        """
        return self._placed(self._rows)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of ``documents()`` that overlap the token range ``[start, stop)``, trimmed to that range."""
        shard = F.col("shard")
        shard_start = F.col("shard_start")
        local_start = F.col("start_in_shard")
        overlapping_shards = self._shards.where(
            (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
        )
        first, last = overlapping_shards.agg(
            *(agg(F.struct(shard, shard_start)) for agg in (F.min, F.max))
        ).first()
        if first is None or start >= stop:
            return self.documents().limit(0)
        preceding = self._rows.where(
            (shard == first.shard) & (local_start <= start - first.shard_start)
        )
        start_filter = (shard > first.shard) | (
            local_start >= (preceding.agg(F.max(local_start)).first()[0] or 0)
        )
        stop_filter = (shard < last.shard) | (local_start < stop - last.shard_start)
        docs = self._placed(
            self._rows.where(
                shard.between(first.shard, last.shard) & start_filter & stop_filter
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        token_ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return docs.withColumns(
            {"start": slice_start, "n_tokens": slice_length, "token_ids": token_ids}
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        global_start = F.col("shard_start") + F.col("start_in_shard")
        joined = lookup_join(df, self._shards, ["shard"], "inner", ["start_in_shard"])
        return joined.select(
            "doc_id", global_start.alias("start"), "n_tokens", "token_ids"
        )
