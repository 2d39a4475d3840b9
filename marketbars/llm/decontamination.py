"""Detect benchmark items in documents, even when their parts are reordered or separated by other text.

A *seed* is an n-gram of ``min_match`` words. Every tile consists of seeds shared by the document and the item.

1. A single pass reduces each text to an *excerpt*: the words in seeds that pass a Bloom filter built from
   the benchmark. The filter's size is capped; a higher false positive rate only makes excerpts longer.
2. Excerpt seeds are joined to item seeds. Pairs that share too few to reach the minimum coverage are pruned.
3. Greedy string tiling verifies the remaining candidate pairs.

Texts are never shuffled. Words are lowercased runs of letters and digits, compared by 64-bit hashes.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketbars.llm.tables import join_on_doc_id
from marketbars.llm.text_arrays import (
    Words,
    byte_set,
    window_coverage_mask,
    list_array,
    lengths_to_offsets,
    iter_text_slices,
    limit_arrow_batch_size,
    hash_ngrams,
)
from marketbars.llm.tiling import greedy_string_tiling
from marketbars.operators.joins import lookup_join
from marketbars.storage import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_WORD_BYTES = byte_set(string.ascii_lowercase + string.digits) | (np.arange(256) >= 128)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_word", "doc_word", "words")])
)

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_BLOOM_HASH_SHIFTS = (36, 18, 0)
_MATCH_ALL_FILTER = np.array([-1])


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose tiles cover at least ``min_coverage`` of the item's words.

    Each pair includes its ``coverage`` and ``tiles``, longest first. A tile holds its zero-based word offsets in
    the item and the document, and its word count. Ties go to the earliest match. Texts are searched in full.
    Null texts, and texts or items shorter than ``min_match`` words, never match. Duplicate rows on
    either side produce a single pair.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = materialize(
        _extract_excerpts(benchmark, "item_id", min_match, _MATCH_ALL_FILTER),
        "benchmark-words",
    )
    items = items.withColumnsRenamed({"row": "item", "words": "item_words"})
    item_seeds = items.select(
        "item",
        F.size("item_words").alias("item_size"),
        F.explode("seeds").alias("seed"),
    )
    excerpts = materialize(
        _extract_excerpts(docs, "doc_id", min_match, _build_bloom_filter(item_seeds)),
        "excerpts",
    )

    doc_seeds = excerpts.select(
        "row", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_index = materialize(
        _build_seed_index(item_seeds, min_match, min_coverage), "benchmark-seeds"
    )
    shared_counts = (
        lookup_join(doc_seeds, seed_index, ["seed"], "inner", ["row"])
        .groupBy("row", "item", "needed")
        .count()
    )
    candidates = shared_counts.where(F.col("count") >= F.col("needed")).join(
        excerpts, "row"
    )
    pairs = lookup_join(
        candidates, items.select("item", "item_words"), ["item"], "inner", ["row"]
    )

    tiled_pairs = pairs.select(
        F.col("row.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        F.size("item_words").alias("item_size"),
        _compute_tiles(min_match).alias("tiles"),
    )
    covered_word_count = F.aggregate(
        "tiles.words", F.lit(0), lambda acc, tile_length: acc + tile_length
    )
    coverage = (covered_word_count / F.col("item_size")).alias("coverage")
    overlaps = materialize(tiled_pairs, "tiles").select(
        "doc_id", "item_id", coverage, "tiles"
    )
    return overlaps.where(F.col("coverage") >= min_coverage)


def report_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and highest-coverage item.

    Ties go to the largest ``item_id``. Clean documents have a null ``item_id`` and coverage 0. Rows with the
    same id get the same result.
    """
    top_overlap = F.max(F.struct("coverage", "item_id")).alias("worst")
    doc_stats = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), top_overlap
    )
    return join_on_doc_id(
        docs.select("doc_id"), materialize(doc_stats, "contaminated"), "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "worst.item_id",
        F.zeroifnull("worst.coverage").alias("coverage"),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``overlaps``, leaving the rest unchanged."""
    return join_on_doc_id(docs, overlaps.select("doc_id"), "left_anti")


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB, stored as an array of 64-bit cells."""
    num_bits = min(
        1 << ((seeds.count() + 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_indices = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    nonzero_cells = (
        seeds.select(F.explode(bit_indices).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    cells = np.zeros(num_bits // 64, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in _BLOOM_HASH_SHIFTS:
        bit_indices = (seeds[indices] >> shift).view(np.int64) & (64 * len(cells) - 1)
        indices = indices[(cells[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
    return indices


def _extract_excerpts(
    texts: DataFrame, id_column: str, min_match: int, bloom_filter: np.ndarray
) -> DataFrame:
    """Return the ``seeds`` that pass the filter, their ``words`` and the word positions (``places``).

    The result is deduplicated on ``row``. Rows with no passing seeds are dropped.
    """
    limit_arrow_batch_size(texts.sparkSession)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                columns = _build_excerpt_columns(
                    batch["text"][row_slice], min_match, broadcast_filter.value
                )
                has_seeds = pc.greater(columns["seeds"].value_lengths(), 0)
                yield pa.record_batch(
                    {"row": batch["row"][row_slice]} | columns
                ).filter(has_seeds)

    row_key = F.struct(
        F.col(id_column).cast("bigint").alias("id"), F.xxhash64("text").alias("content")
    )
    schema = "row struct<id: bigint, content: bigint>, seeds array<bigint>, words array<bigint>, places array<int>"
    excerpts = texts.select(
        row_key.alias("row"), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(extract, schema)
    return excerpts.dropDuplicates(["row"])


def _build_excerpt_columns(
    texts: pa.Array, min_match: int, bloom_filter: np.ndarray
) -> dict[str, pa.Array]:
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        _WORD_BYTES,
    )
    hashes = words.hashes()
    text_indices = words.text_numbers()
    text_offsets = lengths_to_offsets(words.counts)
    seed_starts, seeds = hash_ngrams(hashes, text_indices, min_match)
    hit_indices = _probe_bloom_filter(seeds, bloom_filter)
    seed_starts = seed_starts[hit_indices]
    seeds = seeds[hit_indices]
    covered_indices = np.flatnonzero(
        window_coverage_mask(seed_starts, min_match, len(hashes))
    )
    offsets = covered_indices.searchsorted(text_offsets)
    return {
        "seeds": list_array(
            seeds.view(np.int64), seed_starts.searchsorted(text_offsets)
        ),
        "words": list_array(hashes[covered_indices].view(np.int64), offsets),
        "places": list_array(
            (covered_indices - text_offsets[text_indices[covered_indices]]).astype(
                np.int32
            ),
            offsets,
        ),
    }


def _build_seed_index(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seed to item, with the minimum number of shared seeds in ``needed``.

    The minimum follows from each seed covering ``min_match`` words. Up to half that many seeds are pruned
    if they also occur elsewhere in the benchmark, and the minimum is lowered accordingly. This loses no pairs
    and keeps a common phrase from joining every document that contains it to every item that does.
    """
    min_shared_seeds = F.ceil(F.col("item_size") * min_coverage / min_match - 1e-9)
    item_window = Window.partitionBy("item")
    frequency_rank = F.row_number().over(item_window.orderBy(F.desc("count"), "seed"))
    is_pruned = (F.col("count") > 1) & (frequency_rank <= min_shared_seeds / 2)
    return (
        item_seeds.join(item_seeds.groupBy("seed").count(), "seed")
        .withColumn("left_out", is_pruned)
        .withColumn(
            "needed", min_shared_seeds - F.count_if("left_out").over(item_window)
        )
        .where(~F.col("left_out"))
        .select("seed", "item", "needed")
    )


def _compute_tiles(min_match: int) -> Column:
    def tile_pairs(items: pa.Array, excerpts: pa.Array, places: pa.Array) -> pa.Array:
        pairs = zip(items, excerpts, places, strict=True)
        return pa.array(
            [
                _tile_excerpt(*(value.as_py() for value in pair), min_match)
                for pair in pairs
            ],
            _TILES_TYPE,
        )

    return F.arrow_udf(tile_pairs, from_arrow_type(_TILES_TYPE))(
        "item_words", "words", "places"
    )


def _tile_excerpt(
    item_words: list[int], words: list[int], places: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an excerpt against an item, replacing each gap in the excerpt with one sentinel that never matches."""
    word_by_position = dict(zip(places, words, strict=True))
    padded_positions = sorted({*places, *(pos + 1 for pos in places)})
    tiles = greedy_string_tiling(
        item_words, [word_by_position.get(pos) for pos in padded_positions], min_match
    )
    return [
        (tile.item_start, padded_positions[tile.text_start], tile.length)
        for tile in tiles
    ]
