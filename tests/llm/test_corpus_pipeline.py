from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketbars.llm.tables import SCHEMAS
from marketbars.llm.tokenization import resolve_tokenizer_path
from marketbars.session import create_small_dataframe
from marketbars.storage import materialize
from tests.llm.made_up import LONG_TEXT, documents, junk, prose

# The email address and benchmark item are synthetic.
ADDRESS = "jo.doe@example.com"
ITEM = prose(900, 30)
CLEAN_DOCS = [
    *((doc_id, prose(doc_id + 1, 150)) for doc_id in range(60)),
    (60, LONG_TEXT),
    (None, prose(901)),
]
LOW_QUALITY_DOCS = [(doc_id, junk(doc_id)) for doc_id in range(100, 130)]
EMPTY_DOCS = [(200, None), (201, "")]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[3][1]), (301, LONG_TEXT + " more"), CLEAN_DOCS[4]]
LEAK = (400, prose(902) + ITEM)
PERSONAL = (500, f"{prose(903, 300)}{ADDRESS} {prose(904, 300)}")


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100), 0)
        for doc_id, _ in CLEAN_DOCS[:50] + LOW_QUALITY_DOCS[:24]
    ]
    write_tables(spark, data_dir, labels=labels, benchmark=[(1, ITEM)])
    dfs = [
        documents(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *EMPTY_DOCS,
                *DUPLICATE_DOCS,
                LEAK,
                PERSONAL,
            ],
            clashing=True,
        )
    ]
    for name, run_stage in corpus_pipeline.STAGES:
        dfs.append(materialize(run_stage(spark, dfs[-1], str(data_dir)), name))
    return dfs


def test_each_filter_removes_only_expected_documents(outputs):
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in outputs[:5]
    ]
    removed = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert removed == [
        Counter(doc_id for doc_id, _ in rows)
        for rows in (LOW_QUALITY_DOCS + EMPTY_DOCS, DUPLICATE_DOCS, [LEAK], [])
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:5])


def test_packed_sequences_decode_to_filtered_pseudonymized_texts(outputs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokens_by_doc = {}
    for piece in outputs[-1].orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.token_ids)
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    pseudonymized = texts.pop(PERSONAL[0])
    assert texts == dict(CLEAN_DOCS)
    assert (
        ADDRESS not in pseudonymized
        and "@example.com" in pseudonymized
        and len(pseudonymized) == len(PERSONAL[1])
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
