import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import quality_classifier
from marketbars.llm.attention import TrainingSettings, fit_attention
from marketbars.llm.passages import Bags, extract_passage_features
from marketbars.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    with_quality_score,
)
from marketbars.llm.queries import classify_quality, train_quality_classifier
from marketbars.llm.tables import read_corpus_table
from marketbars.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_ROWS, documents, junk, prose, split_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_bad_passage(seed, passages_before, passages_after):
    return " ".join(
        [
            prose(seed, 64 * passages_before),
            junk(3 * seed + 1, 64),
            prose(-seed, 64 * passages_after),
        ]
    )


@pytest.fixture(scope="module")
def model():
    texts = [
        prose(n, 384) if n % 2 else make_text_with_bad_passage(n, n % 5, 5 - n % 5)
        for n in range(200)
    ]
    return fit_attention(
        extract_passage_features(pa.array(texts)),
        np.arange(200) % 2,
        TrainingSettings(steps=300),
    )


@pytest.fixture
def training_sets(monkeypatch):
    """Stub fit_attention and capture the bags and labels passed to each call."""
    calls = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_attention",
        lambda bags, labels, _: calls.append((bags, labels)),
    )
    return calls


def test_gradient_matches_finite_differences():
    bags = Bags(np.random.default_rng(1).normal(size=(9, 4)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])
    small_model = fit_attention(
        bags, labels, TrainingSettings(encoding_size=3, attention_size=2, steps=10)
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - small_model.forward(bags).scores)).mean()

    for weights, gradients in zip(
        small_model, small_model.gradient(bags, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-6
            )
            weights[index] -= 1e-7


def test_attention_locates_single_bad_passage_near_end_of_long_text(spark, model):
    docs = documents(
        spark, [(1, make_text_with_bad_passage(500, 28, 1)), (2, prose(501, 64 * 30))]
    )
    bad, good = with_quality_score(docs, model).orderBy("doc_id").collect()
    assert bad.score < 0.3 < good.score
    assert np.argmax(bad.attention) == 28 and sum(bad.attention) == pytest.approx(1)


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        classify_quality(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, training_sets):
    labels = [
        (doc_id, int(zlib.crc32(str(doc_id).encode()) % 5 != 0)) for doc_id in range(50)
    ]
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    train_quality_classifier(
        documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(50)]),
        str(tmp_path),
    )
    assert training_sets[0][1].tolist() == [label for _, label in labels if label]


def test_training_sample_respects_limits_and_handles_edge_case_rows(
    spark, training_sets
):
    docs = documents(spark, [(doc_id, prose(doc_id, 128)) for doc_id in range(60)])
    labels = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(600)], LABELS_SCHEMA
    )
    fit_quality_model(docs, labels, max_documents=20)
    fit_quality_model(docs, labels, max_passages=21)
    edge_case_labels = create_small_dataframe(
        spark, [(-5, 0), (-5, 1), (None, 1), (1000, 1), (1003, None)], LABELS_SCHEMA
    )
    fit_quality_model(documents(spark, EDGE_CASE_ROWS, clashing=True), edge_case_labels)
    assert [labels.tolist() for _, labels in training_sets] == [
        [1] * 20,
        [1] * 10,
        [0.5],
    ]


def test_untrained_model_keeps_all_non_blank_documents(spark):
    untrained = fit_quality_model(
        documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    for row in with_quality_score(docs, untrained).collect():
        num_words = len(split_words(row.text))
        assert (row.score, len(row.attention)) == (
            0.5 if num_words else 0,
            -(-num_words // 64),
        )
    assert filter_by_quality_score(docs, untrained).collect() == [
        row for row in docs.collect() if split_words(row.text)
    ]
    assert with_quality_score(documents(spark, []), untrained).collect() == []
    assert (
        with_quality_score(documents(spark, [(1, None)]), untrained).first().score == 0
    )
