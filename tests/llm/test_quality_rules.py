from collections import Counter

import numpy as np
import pytest

from marketbars.llm.isolation_forest import IsolationForest, expected_path_length
from marketbars.llm.quality_rules import (
    BASE_STATISTICS,
    calibrate_threshold,
    evaluate_quality_rules,
)
from marketbars.llm.queries import apply_quality_rules
from marketbars.llm.tables import read_corpus_table
from marketbars.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_ROWS, documents, junk, prose, split_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_stats(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def collect_base_results(result_df):
    return Counter(
        map(
            tuple, result_df.select("doc_id", *BASE_STATISTICS, "base_failed").collect()
        )
    )


def test_base_rules_handle_edge_cases_and_threshold_boundaries_without_labels(spark):
    repeated_text = prose(5, 15) * 2
    boundary_texts = [
        prose(3, 19),
        prose(3, 20),
        repeated_text + prose(6, 69),
        repeated_text + prose(6, 70),
        junk(0),
        junk(1),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts)]
    null_labels = create_small_dataframe(spark, [(1, None), (None, 0)], LABELS_SCHEMA)
    result_df = evaluate_quality_rules(
        documents(spark, rows, clashing=True), null_labels
    )
    assert collect_base_results(result_df) == Counter(
        reference_quality_stats(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in result_df.collect())
    assert evaluate_quality_rules(documents(spark, []), null_labels).collect() == []


def test_sample_stats_match_reference_and_clean_documents_are_kept(spark, medium_dir):
    result_df = apply_quality_rules(spark, medium_dir)
    docs = read_corpus_table(spark, medium_dir, "documents")
    assert collect_base_results(result_df) == Counter(
        reference_quality_stats(row.doc_id, row.text) for row in docs.collect()
    )
    labelled = (
        result_df.where("not base_failed")
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labelled if row.quality]) > 0.97


def test_isolation_forest_rejects_unlabelled_low_quality_documents(spark):
    junk_mask = [doc_id % 11 == 0 for doc_id in range(600)]
    docs = documents(
        spark,
        [
            (doc_id, (junk if is_junk else prose)(doc_id))
            for doc_id, is_junk in enumerate(junk_mask)
        ],
    )
    labels = create_small_dataframe(
        spark,
        [(doc_id, int(not junk_mask[doc_id])) for doc_id in range(200)],
        LABELS_SCHEMA,
    )
    held_out = evaluate_quality_rules(docs, labels).where("doc_id >= 200").collect()
    assert np.mean([row.kept != junk_mask[row.doc_id] for row in held_out]) > 0.98


def test_isolation_forest_path_lengths_with_single_possible_split():
    rows = np.array([[0.0, 7.0]] * 7 + [[1.0, 7.0]])
    path_lengths = -np.log2(
        IsolationForest.grow(rows, 5, 8, seed=1).scores(rows[-2:])
    ) * expected_path_length(8)
    assert path_lengths == pytest.approx([1 + expected_path_length(7), 1])


def test_calibrated_threshold_is_midpoint_of_best_split(spark):
    rows = [(0.3, 1), (0.35, 0), (0.4, 1), (0.5, 1), (0.75, 0), (0.8, 0), (0.9, 1)]
    assert (
        calibrate_threshold(
            create_small_dataframe(spark, rows, "anomaly_score double, quality int")
        )
        == 0.625
    )
