import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketbars.llm.queries import export_token_ids
from marketbars.llm.tables import read_corpus_table
from marketbars.llm.token_files import FileLayout, write_token_files
from marketbars.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose
from tests.plans import get_physical_plan

FRAGMENTS = [
    *" \n\t\x1c\x00'.!0a\u00a0\u2003\u0085\u0301é×漢",
    "  ",
    " the",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(resolve_tokenizer_path()).read_text())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(pa.array(texts, pa.string()), 2).to_pylist() == [
        [*encode(text), 2] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = [prose(1), "It's  UPPER case", *EDGE_CASE_TEXTS[1:4]]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert Encoder(Path(path).read_text()).encode(pa.array(texts), 1).to_pylist() == [
        [*enc.ids, 1] for enc in expected
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_are_sorted_indexed_and_support_pushdown(
    spark, tmp_path, encode, encoding, stored_as
):
    rows = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id)) for doc_id in range(300, 0, -1))]
    layout = FileLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=2 << 10, page_documents=4
    )
    files = write_token_files(
        documents(spark, rows, clashing=True),
        str(tmp_path),
        resolve_tokenizer_path(),
        2,
        layout,
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    expected = [[*encode(text), 2] for _, text in sorted_rows]

    parts = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        ids for part in parts for ids in part.read()["token_ids"].to_pylist()
    ] == expected
    column_chunk = parts[1].metadata.row_group(0).column(4)
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_column_index
        and column_chunk.has_offset_index
    )
    assert parts[1].num_row_groups > 1

    offsets = accumulate(map(len, expected), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, offsets, expected)
    ]
    assert files.documents().orderBy("start").collect() == expected_rows
    assert files.documents().where("doc_id = 77").first().token_ids == [
        *encode(prose(77)),
        2,
    ]
    plan = get_physical_plan(
        files.documents().where("doc_id = 77").select("start"), "formatted"
    )
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan

    all_tokens = [token for ids in expected for token in ids]
    for start, stop in [
        (5000, 40_000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (7, 7),
    ]:
        range_rows = files.token_range(start, stop).orderBy("start").collect()
        assert [token for row in range_rows for token in row.token_ids] == all_tokens[
            start:stop
        ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), resolve_tokenizer_path(), 2
        )
        .documents()
        .collect()
        == []
    )


def test_export_token_ids_returns_offsets_and_checksums(spark, small_dir, encode):
    expected, offset = [], 0
    for row in (
        read_corpus_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = [*encode(row.text), 2]
        expected.append(
            (
                row.doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert sorted(export_token_ids(spark, small_dir).collect()) == expected
