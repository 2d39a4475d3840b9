"""Distributed text tokenization using the ``tokenizers`` library."""

import os
import string
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from marketbars.llm.text_arrays import (
    binary_array,
    byte_set,
    bytes_and_offsets,
    list_array,
    iter_text_slices,
    limit_arrow_batch_size,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_BYTES = 4
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 8 << 20
_WORDS_PER_CALL = 200

_LETTER = byte_set(string.ascii_letters)
_VISIBLE = byte_set(string.ascii_letters + string.digits + string.punctuation)
_ASCII_NON_LETTER = ~_LETTER & (np.arange(256) < 128)
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"

# The NUL byte and its representation in byte-level vocabularies.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, folder: str | None = None
) -> str:
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def map_encoded(
    df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` ending in ``eos_id``, then apply ``transform`` using ``mapInArrow``.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = df.sparkSession.sparkContext.broadcast(file.read())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json.value)
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids = encoder.encode(batch["text"][row_slice], eos_id)
                yield batch[row_slice].drop_columns("text").append_column(
                    "token_ids", token_ids
                )

    limit_arrow_batch_size(df.sparkSession)
    sanitized_df = df.withColumn("text", F.make_valid_utf8("text"))
    return sanitized_df.mapInArrow(
        lambda batches: transform(encode_batches(batches)), schema
    )


def checksums(token_ids: pa.Array) -> pa.Array:
    """Compute the unsigned CRC-32 of each token id list, serialized as little-endian 32-bit integers."""
    ids = token_ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(token_ids.offsets.to_numpy())
        ],
        pa.int64(),
    )


def ids_checksum(token_ids: Column | str) -> Column:
    return F.arrow_udf(checksums, "bigint")(token_ids)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    Special token strings in the input are encoded as plain text, so a document cannot inject a boundary token.

    A byte-level tokenizer never merges across pre-tokenizer splits. Texts are therefore chunked where the
    pre-tokenizer regex is guaranteed to split, and each distinct chunk is encoded once, which is several
    times faster. For any other tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_into_words = _splits_into_words(self._tokenizer)
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known_chunks = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return each text's token ids followed by ``eos_id``, treating nulls as empty."""
        data, text_offsets = bytes_and_offsets(texts)
        boundaries = self._cuts(data, text_offsets)
        id_bytes, chunk_offsets = bytes_and_offsets(
            self._ids_of(binary_array(data, boundaries))
        )
        offsets = chunk_offsets[boundaries.searchsorted(text_offsets)] // _ID_BYTES
        return list_array(
            np.insert(id_bytes.view(np.int32), offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        The pre-tokenizer splits after a run of letters, and before a space adjacent to a visible character.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_into_words:
            is_space = data == ord(" ")
            is_visible = _VISIBLE[data]
            is_boundary[1:-1] = (_LETTER[data[:-1]] & _ASCII_NON_LETTER[data[1:]]) | (
                is_visible[:-1] & is_space[1:]
            )
            continues_text = np.append(is_visible, False)
            continues_text[text_offsets] = False
            is_boundary[:-1] |= is_space & continues_text[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes, encoding only cache misses."""
        if self._known_chunks.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known_chunks = self._known_ids = pa.array([], pa.large_binary())
        cached_count = len(self._known_chunks)
        dict_encoded = pa.concat_arrays(
            [self._known_chunks, chunks]
        ).dictionary_encode()
        misses = dict_encoded.dictionary[cached_count:].cast(pa.large_string())
        is_word = (
            pc.match_substring_regex(misses, _LATIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._splits_into_words
        )
        encodings = (
            self._tokenizer.encode(chunk, add_special_tokens=False)
            for chunk in misses.filter(~is_word).to_pylist()
        )
        non_word_ids = pa.array(
            [np.array(encoding.ids, np.int32).tobytes() for encoding in encodings],
            pa.large_binary(),
        )
        combined_ids = pa.concat_arrays(
            [non_word_ids, self._word_ids(misses.filter(is_word))]
        )
        new_ids = combined_ids.take(is_word.argsort(kind="stable").argsort())
        self._known_chunks, self._known_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._known_ids, new_ids]
        )
        return self._known_ids.take(dict_encoded.indices[cached_count:])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode many words per model call, delimited by a separator byte that never merges.

        Single words need no further splitting, so the pre-tokenizer regex is skipped.
        """
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        encodings = (
            self._unsplit.encode_batch_fast([_SEPARATOR.join(batch) + _SEPARATOR])[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR_TOKEN)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return binary_array(ids[~is_separator], np.append(0, ends) * _ID_BYTES)


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(tokenizer.model, BPE)
        and not tokenizer.model.ignore_merges
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab() if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
    )
