import random
import re
from itertools import product, takewhile

from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import decontamination
from marketbars.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    report_contamination,
)
from marketbars.llm.queries import find_contamination
from marketbars.llm.tables import SCHEMAS, read_corpus_table
from marketbars.llm.tiling import greedy_string_tiling
from marketbars.session import create_small_dataframe
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, prose


def reference_tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_greedy_tiling(item, text, min_length):
    """Repeatedly tile the longest common substring, found by brute force, until none reaches min_length."""
    item, text, tiles = list(item), list(text), []

    def match_length(starts):
        pairs = zip(item[starts[0] :], text[starts[1] :])
        return sum(
            1
            for _ in takewhile(
                lambda pair: pair[0] is not None and pair[0] == pair[1], pairs
            )
        )

    while True:
        starts = max(
            product(range(len(item)), range(len(text))),
            key=match_length,
            default=(0, 0),
        )
        if (length := match_length(starts)) < min_length:
            return tiles
        item[starts[0] : starts[0] + length] = text[starts[1] : starts[1] + length] = [
            None
        ] * length
        tiles.append((*starts, length))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(-1, 1), max_size=30),
    st.lists(st.sampled_from([-1, 0, 0, 1, 1, None]), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_matches_reference_tiling(item, text, min_length):
    assert greedy_string_tiling(item, text, min_length) == reference_greedy_tiling(
        item, text, min_length
    )


def test_finds_all_overlaps_with_saturated_filter_frequent_seeds_and_shuffle_joins(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 256)
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abcde", k=rng.randint(3, max_len)) for _ in range(20)]
        for max_len in (25, 60)
    )
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), SCHEMAS["benchmark"]
    )
    overlaps = find_overlaps(
        documents(spark, enumerate(map(" ".join, texts))), benchmark, min_match=3
    )
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_greedy_tiling(item, text, 3)
        if 2 * sum(length for *_, length in tiles) >= len(item):
            expected[doc_id, item_id] = tiles
    assert 20 < len(expected) < 300
    assert {
        (row.doc_id, row.item_id): row.tiles for row in overlaps.collect()
    } == expected


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    words = [f"wörd{number}" for number in range(40)]
    reordered = [*words[30:], prose(1, 30), *words[10:30], prose(2, 5), *words[:10]]
    cases = {
        1: (" ".join(reordered), 1.0),
        2: (LONG_TEXT + " “" + "”,\n“".join(words).upper(), 1.0),
        3: (" ".join(words[:20]), 0.5),
        4: (" ".join(words[:19] * 3), 0.0),
        5: (" ".join(reversed(words)), 0.0),
        None: (" ".join(words), 1.0),
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text) for doc_id, (text, _) in cases.items()),
        (1, cases[1][0]),
    ]
    items = [
        (7, " ".join(words)),
        (7, " ".join(words)),
        (8, None),
        (9, ""),
        (None, "One"),
    ]
    docs = documents(spark, rows, clashing=True)
    overlaps = find_overlaps(
        docs, create_small_dataframe(spark, items, SCHEMAS["benchmark"])
    )
    assert [row.tiles for row in overlaps.where("doc_id = 1").collect()] == [
        [(10, 40, 20), (0, 65, 10), (30, 0, 10)]
    ]
    report = report_contamination(docs, overlaps).collect()
    assert len(report) == len(rows)
    for row in report:
        coverage = cases.get(row.doc_id, ("", 0.0))[1]
        assert (row.contaminated, row.n_items, row.coverage) == (
            coverage > 0,
            coverage > 0,
            coverage,
        )
    clean_rows = [row for row in docs.collect() if row.doc_id not in (1, 2, 3, None)]
    assert drop_contaminated(docs, overlaps).collect() == clean_rows


def test_empty_tables_have_no_overlaps(spark):
    assert (
        find_overlaps(
            documents(spark, []),
            create_small_dataframe(spark, [], SCHEMAS["benchmark"]),
        ).collect()
        == []
    )


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(
    spark, medium_dir
):
    docs, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    item_texts = [" ".join(reference_tokenize(item.text)) for item in items]
    expected = {
        row.doc_id: any(map(" ".join(reference_tokenize(row.text)).count, item_texts))
        for row in docs
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in find_contamination(spark, medium_dir).collect()
    } == expected
