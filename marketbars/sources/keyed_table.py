"""Upsert support for plain Parquet tables (merge-on-read).

Restatements span every year of the history, so rewriting the affected partitions would rewrite
nearly the whole table. A ``KeyedTable`` instead writes only the changed rows to a new delta folder,
and merges the deltas with the snapshot at read time.

A folder is committed once it is recorded in the table's journal. A partial write leaves the table
unchanged, and writes are idempotent. Concurrent writers are not supported.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.operators.ranking import last_n_per_group
from marketbars.session import create_small_dataframe, get_partition_count
from marketbars.storage import Journal, Location

MAX_BUCKETS = 4096
_BUCKET_COLUMN = "key_bucket"
_BUCKET_PART_COLUMN = "_bucket_part"


class KeyedTable:
    """A Parquet table with one row per ``key``. Key columns must not be null.

    By default, the last write wins. With ``newest_by``, the row that ranks highest in those columns
    wins instead, so a late-arriving older version never overwrites a newer one.

    With ``bucket_by``, one of the key columns, the snapshot is partitioned by hash bucket of that column,
    so a lookup of a few values prunes nearly all files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        merge_every: int = 8,
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._data = f"{path}/data"
        self._journal = Journal(spark, f"{path}/journal")
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._newest_by = list(newest_by)
        self._merge_every = merge_every
        self._bucket_by = bucket_by

    def exists(self) -> bool:
        return len(self._journal) > 0

    def replace(self, rows: DataFrame, is_gathered: bool = False) -> None:
        """Overwrite the table with ``rows``, which must be unique by key.

        Set ``is_gathered`` to skip a shuffle when each partition already holds few buckets, as after ``gather``.
        """
        num_buckets = self._new_buckets() if self._bucket_by else None
        self._journal.append(
            {
                "snapshot": self._write(rows, num_buckets, is_gathered),
                "buckets": num_buckets,
                "changes": [],
            }
        )

    def gather(self, rows: DataFrame, min_partitions: int) -> DataFrame:
        """Repartition into at least ``min_partitions`` single-bucket partitions and add a partition ID column.

        Rows with the same ``bucket_by`` value are co-located, so windows over it and the ID reuse this shuffle.
        """
        num_partitions = self._new_buckets() * math.ceil(
            min_partitions / self._new_buckets()
        )
        return rows.withColumn(
            _BUCKET_PART_COLUMN, self._bucket(num_partitions)
        ).repartitionById(num_partitions, _BUCKET_PART_COLUMN)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key, without reading or rewriting the snapshot.

        Deltas use tiered compaction: ``merge_every`` deltas covering the same number of upserts are merged
        into one, so both the folder count and write amplification grow only logarithmically.
        """
        state = self._journal.latest()
        if state is None:
            self.replace(rows)
            return
        deltas = [*state["changes"], {"folder": self._write(rows), "upserts": 1}]
        self._journal.append(state | {"changes": deltas})
        merge_factor = self._merge_every
        while (
            len(deltas) >= merge_factor
            and deltas[-merge_factor]["upserts"] == deltas[-1]["upserts"]
        ):
            merged = self._winners(
                [self._scan(delta["folder"]) for delta in deltas[-merge_factor:]]
            )
            deltas[-merge_factor:] = [
                {
                    "folder": self._write(merged),
                    "upserts": merge_factor * deltas[-1]["upserts"],
                }
            ]
            self._journal.append(state | {"changes": deltas})

    def compact(self) -> None:
        """Merge all deltas into a new snapshot. Run this once they are too large to broadcast."""
        self.replace(self.read())

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return the current table contents. The snapshot is not shuffled as long as the deltas are small.

        If ``around`` is given, read only the buckets that its rows hash to.
        """
        state = self._journal.latest()
        if state is None:
            return create_small_dataframe(self._spark, [], self._schema.toDDL())
        snapshot, deltas = self._scan(state["snapshot"]), [
            self._scan(delta["folder"]) for delta in state["changes"]
        ]
        if (
            around is not None
            and self._bucket_by
            and _BUCKET_COLUMN in snapshot.columns
        ):
            bucket = self._bucket(state["buckets"])
            bucket_ids = [
                bucket_id for (bucket_id,) in around.select(bucket).distinct().collect()
            ]
            snapshot = snapshot.where(F.col(_BUCKET_COLUMN).isin(bucket_ids))
            deltas = [df.where(bucket.isin(bucket_ids)) for df in deltas]
        snapshot = snapshot.drop(_BUCKET_COLUMN)
        if not deltas:
            return snapshot
        changed_keys = reduce(DataFrame.union, deltas).select(*self._key)
        if self._newest_by:
            deltas.insert(0, snapshot.join(changed_keys, self._key, "left_semi"))
        unchanged_rows = snapshot.join(changed_keys, self._key, "left_anti")
        return unchanged_rows.unionByName(self._winners(deltas)).select(
            *self._schema.names
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded folders. They are kept for in-flight readers until retention removes them."""
        live_folders = self._live_folders()
        all_folders = Location(self._spark, self._data).names()
        return [
            f"{self._data}/{name}"
            for name in all_folders
            if name not in live_folders and name < max(live_folders, default="")
        ]

    def _live_folders(self) -> list[str]:
        state = self._journal.latest()
        return (
            [state["snapshot"], *(delta["folder"] for delta in state["changes"])]
            if state
            else []
        )

    def _new_buckets(self) -> int:
        return min(2 * get_partition_count(self._spark), MAX_BUCKETS)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._bucket_by), num_buckets).cast("int")

    def _write(
        self, rows: DataFrame, num_buckets: int | None = None, is_gathered: bool = False
    ) -> str:
        folder = f"{len(self._journal):010d}"
        rows = rows.to(self._schema)
        writer = rows.write
        if num_buckets:
            # The rebalance hint co-locates each bucket and splits any that are too large for one task.
            bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets))
            writer = (
                bucketed if is_gathered else bucketed.hint("rebalance", _BUCKET_COLUMN)
            ).write.partitionBy(_BUCKET_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self._data}/{folder}"
        )
        return folder

    def _scan(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._data}/{folder}")

    def _winners(self, dfs_oldest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_oldest_first) == 1:
            return dfs_oldest_first[0]
        versioned_dfs = [
            df.withColumn("write_no", F.lit(write_no))
            for write_no, df in enumerate(dfs_oldest_first)
        ]
        candidates = reduce(DataFrame.unionByName, versioned_dfs)
        return last_n_per_group(
            candidates, self._key, [*self._newest_by, "write_no"]
        ).drop("write_no")
