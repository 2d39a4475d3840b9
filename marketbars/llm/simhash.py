"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Scan the texts once to compute fingerprints, then deduplicate the fingerprints.
2. Split the 64 bits into ``max_distance + 2`` blocks. Two fingerprints within that Hamming distance match
   on at least two blocks, so they share the *shard* keyed by those bits. Singleton shards are skipped.
3. Build a BK-tree for each remaining shard, or several for a large shard. Join the trees to the shards'
   probes with a broadcast join if their measured size allows, and a shuffle join otherwise.
4. Reduce each task's neighbour pairs to a spanning forest, then merge the forests into connected components.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.bk_trees import BKForest, build_bk_trees
from marketbars.llm.components import (
    LINK_SCHEMA,
    connected_components,
    compute_spanning_links,
)
from marketbars.llm.tables import join_on_doc_id
from marketbars.llm.text_arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    make_text_udf,
)
from marketbars.operators.joins import lookup_join, salted_join
from marketbars.session import get_partition_count
from marketbars.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 4096

_HASH_SEED = 42
_BITS = 64
_SHARD_BLOCKS = 2
_SHARD_COLUMNS = ["mask", "bits"]

# Cap the batch size so that the uint16 bit counts cannot overflow.
_SHINGLE_BATCH_SIZE = 0xFFFF


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is 1 if it is set in more than half
    of the shingles' XXH64 hashes, including duplicates, so a tie gives 0. A text shorter than
    ``shingle_words`` words forms a single shingle. A text that is null or has no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        bits = np.array(
            [
                _majority_bits(content.lower().split(), shingle_words)
                for content in contents
            ]
        )
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return make_text_udf(fingerprint_batch, "bigint")(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and the search is exact.
    Texts without words are linked like any others. Duplicate rows are preserved. A component whose ids
    are all null has a null id.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint-classes",
    )
    links = _search_shard_trees(
        materialize(
            _build_shard_trees(distinct_fingerprints, max_distance, tree_size),
            "bk-trees",
        ),
        max_distance,
    )
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = distinct_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    fingerprint_roots = materialize(
        joined.withColumn("root", F.coalesce("root", "fingerprint")), "rooted-classes"
    )
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = salted_join(
        fingerprint_roots, component_ids, ["root"], "inner", ["fingerprint"]
    ).select("fingerprint", "component_id")
    clustered_docs = salted_join(
        fingerprints, component_lookup, ["fingerprint"], "inner", ["doc_id"]
    )
    return clustered_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id count as one document. If kept, it is deduplicated to the row whose text sorts first.
    """
    clustered_docs = group_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = F.col("stays")
    has_duplicate_rows = F.col("rows") > 1
    id_summary = clustered_docs.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialize(
        id_summary.where(~is_canonical | has_duplicate_rows), "duplicates"
    )
    unaffected_docs = join_on_doc_id(docs, duplicate_ids.select("doc_id"), "left_anti")
    ids_to_deduplicate = duplicate_ids.where(is_canonical).select("doc_id")
    if ids_to_deduplicate.isEmpty():
        return unaffected_docs
    duplicate_rows = join_on_doc_id(docs, ids_to_deduplicate, "left_semi").select(
        F.struct("*").alias("row")
    )
    deduplicated_rows = duplicate_rows.groupBy("row.doc_id").agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    return unaffected_docs.union(deduplicated_rows.select("row.*"))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, _BITS)
            .sum(0, np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def _shard_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for every combination of ``_SHARD_BLOCKS`` blocks."""
    num_blocks = max_distance + _SHARD_BLOCKS
    if not _SHARD_BLOCKS <= num_blocks <= _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - _SHARD_BLOCKS}")
    block_masks = [
        sum(1 << bit for bit in range(first_bit, _BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return (
        np.array(
            [
                sum(combination)
                for combination in combinations(block_masks, _SHARD_BLOCKS)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(
    distinct_fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return one row per BK-tree (up to roughly ``tree_size`` nodes) with its shard key, ``part`` and node arrays."""
    masks = F.lit(_shard_masks(max_distance)).cast("array<bigint>")
    shard_members = distinct_fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    shard_members = shard_members.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    candidate_shards = materialize(
        shard_members.groupBy(*_SHARD_COLUMNS).count().where(F.col("count") > 1),
        "shards",
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_size))

    def compute_parents(trees: pa.Array) -> pa.Array:
        sizes = trees.value_lengths().to_numpy()
        return list_array(
            build_bk_trees(trees.flatten().to_numpy(), sizes), lengths_to_offsets(sizes)
        )

    return (
        lookup_join(
            shard_members, candidate_shards, _SHARD_COLUMNS, "inner", ["fingerprint"]
        )
        .groupBy(*_SHARD_COLUMNS, part.alias("part"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
        .withColumn("parents", F.arrow_udf(compute_parents, "array<int>")("nodes"))
    )


def _search_shard_trees(trees: DataFrame, max_distance: int) -> DataFrame:
    """Probe each tree with its own fingerprints and those from higher-numbered parts of the same shard."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, nodes, parents = (
                batch[name].flatten().to_numpy()
                for name in ("probes", "nodes", "parents")
            )
            forest = BKForest(nodes, parents, batch["nodes"].value_lengths().to_numpy())
            pairs = forest.search(
                probes,
                lengths_to_run_ids(batch["probes"].value_lengths().to_numpy()),
                max_distance,
            )
            yield pa.record_batch(
                compute_spanning_links(np.concatenate([probes, nodes]), pairs)
            )

    probes = trees.select(
        *_SHARD_COLUMNS,
        F.col("nodes").alias("probes"),
        F.col("part").alias("own_part"),
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
    )
    repartitioned_probes = probes.repartition(
        get_partition_count(trees.sparkSession), *_SHARD_COLUMNS, "part", "own_part"
    )
    probes_with_trees = lookup_join(
        repartitioned_probes,
        trees,
        [*_SHARD_COLUMNS, "part"],
        "inner",
        ["own_part"],
        sized_like=probes,
    )
    return probes_with_trees.select("probes", "nodes", "parents").mapInArrow(
        search_partition, LINK_SCHEMA
    )
