"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Only a histogram of piece lengths is collected to the driver. The resulting plan assigns a sequence and offset
to the n-th piece of each length, so the whole corpus is packed as a single bin packing problem.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.packing_plan import (
    GROUPS,
    SMALL_SHARES,
    SequenceLayout,
    find_best_plan,
)
from marketbars.llm.text_arrays import (
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    lengths_to_run_ids,
)
from marketbars.llm.tokenization import checksums, map_encoded
from marketbars.operators.joins import lookup_join
from marketbars.session import create_small_dataframe, get_partition_count
from marketbars.storage import materialize

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each int, first_offset int"
_BUCKETS_PER_TASK = 8


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces only if it exceeds ``capacity``.

    Pieces are numbered from 0, and ``start`` is the token offset in the document. All but the first are
    full. A null or empty text yields one piece containing only ``eos_id``. Duplicate rows yield duplicate pieces.
    The checksum of each piece's ``token_ids`` is computed here to avoid a second Python worker per task.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_lengths = batch["token_ids"].value_lengths().to_numpy().astype(np.int64)
            piece_counts = -(-doc_lengths // capacity)
            row_indices = lengths_to_run_ids(piece_counts)
            piece_indices = positions_in_runs(piece_counts)
            end_offsets = (
                doc_lengths[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            piece_lengths = np.minimum(end_offsets, capacity)
            token_ids = list_array(
                batch["token_ids"].flatten().to_numpy(),
                lengths_to_offsets(piece_lengths),
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": end_offsets - piece_lengths,
                "length": piece_lengths,
                "ids_crc32": checksums(token_ids),
                "token_ids": token_ids,
            }
            yield pa.record_batch(columns)

    return map_encoded(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        tokenizer_path,
        eos_id,
        chunk_batches,
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_groups: int = GROUPS,
    small_shares: Sequence[float] = SMALL_SHARES,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and have no gaps. Other columns pass through one materialization and one
    shuffle; existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are packed separately,
    and pieces of equal length are assigned by a hash of their ids. A length outside 1 to ``capacity`` raises
    ``ValueError``. See ``plan_sequences`` and ``find_best_plan`` for the algorithm.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col("length")
    length_counts = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    layouts = find_best_plan(length_counts, capacity, num_groups, small_shares)
    ranked = _with_rank_per_length(
        materialized.select("length", "doc_id", "piece", F.struct("*").alias("row")),
        length_counts,
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(
                create_small_dataframe(
                    pieces.sparkSession, _generate_slots(layouts), _SLOT_SCHEMA
                )
            ),
            "length",
        )
        .where((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.floor(rank_in_slot / F.col("each"))).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + rank_in_slot % F.col("each") * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.token_ids").alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _generate_slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run in each layout, mapping a rank range for that length to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, pieces_per_sequence in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * layout.sequences
            yield length, first_rank, next_rank[
                length
            ], sequence_id, pieces_per_sequence, offset
            offset += pieces_per_sequence * length
        sequence_id += layout.sequences


def _with_rank_per_length(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets, each a fraction of a task's rows and ranked independently.
    """
    spark = pieces.sparkSession
    rows_per_bucket = (
        sum(length_counts.values()) // (_BUCKETS_PER_TASK * get_partition_count(spark))
        + 1
    )
    buckets_per_length = (
        (length, -(-count // rows_per_bucket))
        for length, count in length_counts.items()
    )
    salted = pieces.join(
        F.broadcast(
            create_small_dataframe(
                spark, buckets_per_length, "length bigint, buckets bigint"
            )
        ),
        "length",
    )
    salted = salted.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece"), "buckets")
    )
    bucket_keys = ["length", "bucket"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = materialize(
        salted.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, rank_offset.alias("before")),
        "length-buckets",
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("doc_id", "piece"))
        - 1
    )
    joined = lookup_join(
        salted, bucket_offsets, bucket_keys, "inner", ["doc_id", "piece"]
    )
    return joined.withColumn("rank", F.col("before") + rank_in_bucket)
