import math
import struct
import subprocess
import sys
import zlib
from collections import Counter, defaultdict, deque
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from marketbars.llm.packing_plan import (
    LengthRun,
    group_lengths,
    plan_sequences,
    find_best_plan,
)
from marketbars.llm.queries import pack_documents
from marketbars.llm.tables import read_corpus_table
from marketbars.llm.tokenization import resolve_tokenizer_path
from marketbars.session import create_small_dataframe
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents

PLAN_AFTER_FORK_SCRIPT = """
import os
from marketbars.llm.packing_plan import plan_sequences

if os.fork() == 0:
    os._exit(0)
plan_sequences(dict.fromkeys(range(600, 2000, 7), 3), 2048)
"""


def reference_chunk_tokens(ids, capacity):
    first_length = len(ids) % capacity or capacity
    ends = range(first_length, len(ids) + 1, capacity)
    return [
        (piece, max(end - capacity, 0), tuple(ids[max(end - capacity, 0) : end]))
        for piece, end in enumerate(ends)
    ]


def count_sequences(pieces, capacity):
    """Count the sequences, asserting that they have no gaps or overlaps and do not exceed capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_allocates_one_slot_per_piece(counts, groups):
    slot_counts = Counter()
    for layout in plan_sequences(counts, 60, groups):
        assert 0 < layout.tokens <= 60 and layout.sequences > 0
        for length, num_pieces in layout.runs:
            slot_counts[length] += num_pieces * layout.sequences
    assert slot_counts == counts


def test_length_groups_are_equal_sized_and_rounded_up():
    groups = group_lengths(
        deque([LengthRun(90, 1), LengthRun(80, 4), LengthRun(70, 2), LengthRun(60, 2)]),
        3,
    )
    assert {size: list(runs) for size, runs in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        70: [(70, 1), (60, 2)],
    }


def test_plan_is_optimal_on_best_fit_worst_case():
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert (
        sum(
            layout.sequences for layout in plan_sequences(counts, 1000, small_share=0.2)
        )
        == 9000
    )
    assert (
        sum(layout.sequences for layout in plan_sequences(counts, 1000, small_share=1))
        == 11000
    )


@pytest.mark.parametrize("small_shares", [(0.2, 0.3), (0.3, 0.2)])
def test_selects_small_piece_threshold_that_minimizes_sequence_count(small_shares):
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert (
        sum(
            layout.sequences
            for layout in find_best_plan(counts, 1000, small_shares=small_shares)
        )
        == 9000
    )


def test_plan_for_billions_of_pieces_is_compact_with_little_padding():
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 200_000).astype(int) % 2048 + 1
    counts = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    layouts = plan_sequences(counts, 2048)
    assert len(layouts) < 10_000
    assert sum(layout.sequences for layout in layouts) * 2048 < 1.005 * math.sumprod(
        counts, counts.values()
    )


def test_planning_does_not_hang_after_fork():
    subprocess.run(
        [sys.executable, "-c", PLAN_AFTER_FORK_SCRIPT],
        cwd=Path(__file__).parents[2],
        timeout=60,
        check=True,
    )


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(
    spark, encode, no_broadcast
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 127),
        (2, " a" * 128),
        *((doc_id, "tie") for doc_id in range(3, 200)),
    ]
    pieces = tokenize_and_chunk(
        documents(spark, rows, clashing=True), resolve_tokenizer_path(), 0, capacity=128
    )
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in pieces.columns
    ]
    packed = pack_pieces(
        pieces.withColumns(dict.fromkeys(extra_columns, pieces["piece"])), capacity=128
    )
    actual = packed.collect()
    expected = Counter(
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_chunk_tokens([*encode(text), 0], 128)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(row.token_ids)) for row in actual
        )
        == expected
    )
    assert all(row["rank"] == row["row"] == row.piece for row in actual)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == count_sequences(actual, 128)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length]
        == row.token_ids
        for row in actual
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(documents(spark, []), resolve_tokenizer_path(), 0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_dataframe(
                spark,
                [(1, 0, 2049), (2, 0, None)],
                "doc_id bigint, piece int, length bigint",
            )
        )


def test_packing_sample_documents_is_near_optimal(spark, small_dir, encode):
    actual = pack_documents(spark, small_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (
            row.doc_id,
            piece,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for row in read_corpus_table(spark, small_dir, "documents").collect()
        for piece, start, ids in reference_chunk_tokens([*encode(row.text), 0], 2048)
    )
    assert (
        count_sequences(actual, 2048)
        <= math.ceil(sum(row.length for row in actual) / 2048) + 1
    )
