"""Vectorized NumPy operations on text batches that avoid creating a Python object per word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_set(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NOT_WHITE_SPACE = ~byte_set(string.whitespace)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's data and offsets (the inverse of ``binary_array``), treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into consecutive row slices of about ``slice_bytes``. A slice's last text may exceed the limit."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    start_rows = np.flatnonzero(
        np.diff(byte_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_rows, [*start_rows[1:], len(texts)])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless a limit is already configured.

    An executor and its workers hold several off-heap copies of each batch. DataFrames are evaluated
    lazily, so the setting must stay in effect after the call that builds them returns.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


@dataclass(frozen=True)
class Words:
    """Columnar representation of the words in a batch of texts.

    ``data`` holds the newline-terminated texts as bytes, indexed by ``text_offsets``. ``starts``
    and ``lengths`` locate each word in ``data``, ``letters`` holds the concatenated word bytes, and
    ``counts`` is the number of words per text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of ``word_bytes``."""
        text_bytes, offsets = bytes_and_offsets(texts)
        data = np.insert(text_bytes, offsets[1:], ord("\n"))
        text_offsets = offsets + np.arange(len(offsets))
        in_word = word_bytes[data]
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            data,
            text_offsets,
            data[in_word],
            starts,
            ends - starts,
            np.diff(starts.searchsorted(text_offsets)),
        )

    def text_numbers(self) -> np.ndarray:
        return lengths_to_run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_values(binary_array(self.letters, lengths_to_offsets(self.lengths)))

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match ``byte_mask``, a ``byte_set`` lookup table."""
        return np.add.reduceat(
            byte_mask[self.data], self.text_offsets[:-1], dtype=np.int64
        )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string that is stable across batches."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that does not cross a text boundary."""
    ngram_count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + hashes[offset : offset + ngram_count]
        )
    starts = np.flatnonzero(text_ids[:ngram_count] == text_ids[n - 1 :])
    return starts, ngram_hashes[starts]


def window_coverage_mask(
    starts: np.ndarray, window_size: int, word_count: int
) -> np.ndarray:
    """Return a mask of the words covered by any of the windows beginning at ``starts``."""
    covered = np.zeros(word_count, bool)
    for offset in range(window_size):
        covered[starts + offset] = True
    return covered


def hash_with_group(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mix the group id into each hash, so equal values match only within the same group."""
    return hashes ^ (group_ids.astype(np.uint64) * _HASH_MULTIPLIER)


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the frequency of each element of ``keys``, aligned with the input."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def repeated_ngram_mask(hashes: np.ndarray, text_ids: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts, keys = hash_ngrams(hashes, text_ids, n)
    return window_coverage_mask(
        starts[count_occurrences(hash_with_group(text_ids[starts], keys)) > 1],
        n,
        len(hashes),
    )
