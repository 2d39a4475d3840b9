"""Quality filtering on text statistics, using two fixed rules and an isolation forest for other anomalies.

Texts are scanned once. Fitting, calibration and filtering all use the materialized statistics.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.isolation_forest import IsolationForest
from marketbars.llm.tables import bounded_sample
from marketbars.llm.text_arrays import (
    NOT_WHITE_SPACE,
    Words,
    binary_array,
    byte_set,
    hash_values,
    repeated_ngram_mask,
    make_text_udf,
    hash_with_group,
)
from marketbars.schema import SEED
from marketbars.storage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (
    *BASE_STATISTICS,
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_symbol_words",
)

# Use ratios as features so that length alone never makes a text an outlier. Repeated words have their own rule.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_symbol_words", "n_words"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_dup_lines", "n_lines"),
)

_SYMBOLS = byte_set("#*$%&|<>")
_CAPITALS = byte_set(string.ascii_uppercase)
_PUNCTUATION = byte_set(string.punctuation)
_WORD_CHAR_LEAD_BYTES = NOT_WHITE_SPACE & (np.arange(256) >> 6 != 0b10)
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class IsolationForestSettings:
    """Forest hyperparameters. Training samples at most ``trees * rows_per_tree`` documents from the whole table."""

    trees: int = 100
    rows_per_tree: int = 256
    seed: int = SEED


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are the
    characters ``#*$%&|<>``, and ``n_symbol_words`` counts words that start or end with one. Blank lines are
    ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words in an
    8-gram that occurs more than once in the text. Uppercase and punctuation counts are ASCII-only.
    """
    stats = make_text_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )("text")
    return docs.withColumns({name: stats[name] for name in STATISTICS})


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    settings: IsolationForestSettings = IsolationForestSettings(),
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept`` for each row.

    The base rules reject texts with fewer than 20 words or more than 30% repeated words. Remaining texts
    are rejected if their anomaly score exceeds the threshold that minimizes misclassifications against
    ``labels.quality`` (without sampling). Null labels are ignored. If no threshold beats keeping them all,
    such as when there are no labels, all are kept. Duplicate rows get the same result.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    doc_stats = materialize(
        with_statistics(docs.select("doc_id", "text")).drop("text"), "rule-statistics"
    )
    score = _anomaly_score(_fit_forest(doc_stats, settings))
    labelled_docs = doc_stats.where(~base_failed).join(
        labels.select("doc_id", "quality").dropna(), "doc_id"
    )
    threshold = calibrate_threshold(labelled_docs.withColumn("anomaly_score", score))
    scored_docs = doc_stats.withColumns(
        {"base_failed": base_failed, "anomaly_score": score}
    )
    return scored_docs.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def calibrate_threshold(labelled_docs: DataFrame) -> float:
    """Return the inclusive ``anomaly_score`` threshold that minimizes misclassifications against ``quality``.

    Thresholds are searched in steps of 0.001. Ties resolve to the middle candidate to maximize the margin.
    """
    by_step = labelled_docs.select(
        F.ceil(F.col("anomaly_score") * _SCORE_STEPS).alias("step"), "quality"
    ).groupBy("step")
    gain_by_step = np.zeros(_SCORE_STEPS + 1, np.int64)
    for step, gain in by_step.agg(
        F.sum(F.when(F.col("quality") > 0, 1).otherwise(-1))
    ).collect():
        gain_by_step[step] = gain
    cumulative_gain = gain_by_step.cumsum()
    best_steps = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return (
        1.0
        if best_steps[-1] == _SCORE_STEPS
        else float(best_steps[len(best_steps) // 2] / _SCORE_STEPS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_text_ids = words.text_numbers()

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    has_word = np.diff(words.starts.searchsorted(line_offsets)) > 0
    line_text_ids = (
        words.text_offsets.searchsorted(line_offsets[:-1][has_word], side="right") - 1
    )
    line_keys = hash_with_group(
        line_text_ids, hash_values(binary_array(words.data, line_offsets))[has_word]
    )
    _, distinct_line_indices = np.unique(line_keys, return_index=True)
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.starts + words.lengths - 1]
    counts = {
        "n_words": words.counts,
        "word_chars": words.count_bytes(_WORD_CHAR_LEAD_BYTES),
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": count_per_text(line_text_ids)
        - count_per_text(line_text_ids[distinct_line_indices]),
        "n_repeat_words": count_per_text(
            word_text_ids[
                repeated_ngram_mask(words.hashes(), word_text_ids, REPEAT_WINDOW)
            ]
        ),
        "n_lines": count_per_text(line_text_ids),
        "n_capitals": words.count_bytes(_CAPITALS),
        "n_punctuation": words.count_bytes(_PUNCTUATION),
        "n_symbol_words": count_per_text(
            word_text_ids[_SYMBOLS[first_bytes] | _SYMBOLS[last_bytes]]
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _ratio_features() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in _RATIOS
        )
    )


def _to_feature_matrix(ratios: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(ratios).to_numpy().reshape(-1, len(_RATIOS))


def _fit_forest(
    doc_stats: DataFrame, settings: IsolationForestSettings
) -> IsolationForest:
    sample = (
        bounded_sample(doc_stats, settings.trees * settings.rows_per_tree)
        .select(_ratio_features())
        .toArrow()
    )
    return IsolationForest.grow(
        _to_feature_matrix(sample[0]),
        settings.trees,
        settings.rows_per_tree,
        settings.seed,
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(ratios)))

    return F.arrow_udf(score_batch, "double")(_ratio_features())
