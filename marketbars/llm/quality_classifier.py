"""Document quality scoring using attention pooling over passages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.attention import AttentionModel, TrainingSettings, fit_attention
from marketbars.llm.passages import FEATURE_COUNT, Bags, extract_passage_features
from marketbars.llm.tables import bounded_sample, deterministic_uniform
from marketbars.llm.text_arrays import list_array, lengths_to_offsets, make_text_udf
from marketbars.storage import materialize

MIN_SCORE = 0.3
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_PASSAGES = 200_000
FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of ids held out for evaluation. Null ids evaluate to false."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    settings: TrainingSettings = TrainingSettings(),
) -> AttentionModel:
    """Train a model to predict ``labels.quality`` from text alone.

    Training uses a deterministic random sample of whole labelled documents, capped at ``max_documents``
    documents and ``max_passages`` total passages (about 350 bytes each). Null labels, labels with no
    matching document and texts without words are ignored. Multiple labels for a document are
    averaged, and documents are deduplicated by id.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "quality-labels"
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(matched_labels, max_documents)), "doc_id"
    )
    featurized_docs = sampled_docs.withColumn(
        "features", make_text_udf(_extract_flat_features, "array<float>")("text")
    )
    examples = featurized_docs.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    table = (
        _limit_to_passage_budget(
            materialize(examples, "quality-examples"), max_passages
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, FEATURE_COUNT)
    bag_sizes = pc.list_value_length(table["features"]).to_numpy() // FEATURE_COUNT
    return fit_attention(Bags(features, bag_sizes), table["label"].to_numpy(), settings)


def with_quality_score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and the per-passage ``attention`` weights.

    Texts are never truncated. A text that is null or has no words has no passages and scores 0.
    Duplicate rows get the same score. No shuffle is required.
    """
    prediction = _predict_quality(model)
    return docs.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def filter_by_quality_score(
    docs: DataFrame, model: AttentionModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, leaving their columns unchanged."""
    return docs.where(_predict_quality(model)["score"] >= min_score)


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    bags = extract_passage_features(texts)
    return list_array(
        bags.features.ravel(), lengths_to_offsets(bags.sizes) * FEATURE_COUNT
    )


def _limit_to_passage_budget(examples: DataFrame, max_passages: int) -> DataFrame:
    """Select examples in deterministic random order while their cumulative passage count fits ``max_passages``."""
    num_passages = F.size("features") / FEATURE_COUNT
    eligible_examples = examples.where(num_passages.between(1, max_passages))
    sorted_draws = (
        eligible_examples.select(
            deterministic_uniform().alias("draw"), num_passages.alias("passages")
        )
        .toArrow()
        .sort_by("draw")
    )
    draws_in_budget = sorted_draws["draw"].to_numpy()[
        sorted_draws["passages"].to_numpy().cumsum() <= max_passages
    ]
    return eligible_examples.where(
        deterministic_uniform() <= float(draws_in_budget.max(initial=0))
    )


def _predict_quality(model: AttentionModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        has_words = bags.sizes > 0
        activations = model.forward(Bags(bags.features, bags.sizes[has_words]))
        scores = np.zeros(len(texts))
        scores[has_words] = activations.scores
        attention = list_array(activations.attention, lengths_to_offsets(bags.sizes))
        return pa.StructArray.from_arrays(
            [pa.array(scores), attention], ["score", "attention"]
        )

    return make_text_udf(
        predict_batch, "struct<score: double, attention: array<double>>"
    )("text")
