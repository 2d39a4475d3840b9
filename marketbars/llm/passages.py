"""Passage-level feature extraction for text documents."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketbars.llm.text_arrays import (
    Words,
    byte_set,
    repeated_ngram_mask,
    count_occurrences,
    lengths_to_offsets,
    positions_in_runs,
    hash_with_group,
)

PASSAGE_WORDS = 64

# ASCII character classes. Two extra classes cover the remaining ASCII characters and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|/\\<>[]{}=_",
)
_CHAR_CLASS_BY_BYTE = np.select(
    [*map(byte_set, _CHAR_CLASSES), np.arange(256) < 128],
    range(len(_CHAR_CLASSES) + 1),
    len(_CHAR_CLASSES) + 1,
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2

# Bucket lookup indexed by word length in bytes. Longer words fall into the last bucket.
_BUCKET_BY_WORD_LENGTH = np.array([0, 0, 1, 2, 3, 4, 4, 5, 5, 5, 6, 6, 6, 6, 6, 7])
_LENGTH_BUCKETS = 8
_WORD_BUCKETS = 64
_REPEAT_WINDOW = 5

FEATURE_COUNT = _CHAR_CLASS_COUNT + _LENGTH_BUCKETS + _WORD_BUCKETS + 5


@dataclass(frozen=True)
class Bags:
    """Texts as bags of passages: ``features`` has one row per passage and ``sizes`` is the passage count per text."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)[:-1]

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.sizes[indices]
        return Bags(
            self.features[
                np.repeat(self.starts[indices], sizes) + positions_in_runs(sizes)
            ],
            sizes,
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text into evenly sized passages of at most ``PASSAGE_WORDS`` words and compute their features.

    The features are the character class and word length distributions, three repetition metrics, the
    fraction of words that end a line, the passage length, and a hashed bag of words. Texts are never
    truncated, and a text without words produces no passages.
    """
    words = Words.of(texts)
    text_ids = words.text_numbers()
    hashes = words.hashes()
    bag_sizes = -(-words.counts // PASSAGE_WORDS)
    passage_ids = (
        lengths_to_offsets(bag_sizes)[text_ids]
        + positions_in_runs(words.counts)
        * bag_sizes[text_ids]
        // words.counts[text_ids]
    )
    num_passages = int(bag_sizes.sum())
    word_counts = np.bincount(passage_ids, minlength=num_passages)

    def normalized_histograms(
        row_ids: np.ndarray, class_ids: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_classes + class_ids, minlength=num_passages * num_classes
        ).reshape(-1, num_classes)
        return counts / counts.sum(axis=1, keepdims=True)

    word_keys = hash_with_group(passage_ids, hashes)
    word_selectors = (
        np.flatnonzero(word_keys[1:] == word_keys[:-1]),
        count_occurrences(word_keys) > 1,
        repeated_ngram_mask(hashes, text_ids, _REPEAT_WINDOW),
        words.data[words.starts + words.lengths] != ord(" "),
    )
    style_features = [
        normalized_histograms(
            np.repeat(passage_ids, words.lengths),
            _CHAR_CLASS_BY_BYTE[words.letters],
            _CHAR_CLASS_COUNT,
        ),
        normalized_histograms(
            passage_ids,
            _BUCKET_BY_WORD_LENGTH.take(words.lengths, mode="clip"),
            _LENGTH_BUCKETS,
        ),
        *(
            np.bincount(passage_ids[selector], minlength=num_passages) / word_counts
            for selector in word_selectors
        ),
        word_counts / PASSAGE_WORDS,
    ]
    bag_of_words = normalized_histograms(
        passage_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
    )
    return Bags(
        np.column_stack([*map(np.sqrt, style_features), bag_of_words]).astype(
            np.float32
        ),
        bag_sizes,
    )
