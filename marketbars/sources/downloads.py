"""Read an extracted download: ``etfs/*.csv``, ``stocks/*.csv`` and top-level ``symbols*.csv``."""

import io
import math
from collections.abc import Iterator
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.csv_text import parse_header_layout
from marketbars.functions.file_names import ASSET_CLASSES, is_price_file, is_symbol_list
from marketbars.functions.urls import decode_path
from marketbars.operators.joins import lookup_join
from marketbars.schema import PRICE_HEADERS
from marketbars.session import get_partition_count
from marketbars.sources.folders import (
    TaskFolder,
    list_files,
    decode_stored_path,
    read_files,
)
from marketbars.sources.price_text import (
    LINE_ORDER,
    WHOLE_FILE_BYTES,
    audit_lines,
    parse_listings,
    parse_price_lines,
    split_price_lines,
)
from marketbars.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from marketbars.sources.text_blocks import BLOCK_SCHEMA, map_files, read_blocks
from marketbars.storage import Location, materialize, get_shared_folder

FILES_PER_BATCH = 100_000
_BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
_FILE_OPEN_COST_BYTES = 1 << 10
_CSV_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_PRICE_FOLDERS_GLOB = "{" + ",".join(ASSET_CLASSES) + "}"
_HIDDEN_FILE_PATTERN = r"/[_.][^/]*\z"


class Download:
    """Reads price rows and listings from a download folder.

    The folder is listed once on the executors and the result is materialized, because a Spark file scan
    would list and filter every file on a single thread. A scan is the fallback for storage that only
    Spark can access.

    Files up to ``whole_file_bytes`` are read whole, so that lines are matched to their header without a
    shuffle. Larger price files are split across tasks and joined with their headers. Larger symbol
    lists, whose fields may contain line breaks, are split into blocks at record boundaries. So are the
    larger price files that Spark treats as hidden because their names start with ``_`` or ``.``.
    """

    row_order = LINE_ORDER

    def __init__(
        self, spark: SparkSession, root: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ):
        self._spark = spark
        self._root = root
        self._whole_file_bytes = whole_file_bytes
        self._uri = Location(spark, root).uri()
        self._is_scanned = not TaskFolder.reaches(self._uri)
        if self._is_scanned:
            scan = (
                spark.read.format("binaryFile")
                .options(**_CSV_LISTING_OPTIONS)
                .load(root)
            )
            self._files = self._with_paths(scan).withColumn(
                "bytes", F.col("_metadata.file_size")
            )
        else:
            self._files = materialize(self._list_files(), "files")
        is_large = F.col("bytes") > whole_file_bytes
        self._whole_files = self._files.where(~is_large)
        self._large_files = self._files.where(is_large).select(
            "file_path", "stored_path"
        )

    def listings(self) -> DataFrame:
        """Return the combined symbol lists without opening any other files."""
        is_listing = is_symbol_list(F.col("file_path"))
        file_texts = self._texts(self._whole_files.where(is_listing))
        large_files = self._large_files.where(is_listing)
        if large_files.isEmpty():
            return parse_listings(file_texts)
        return parse_listings(
            file_texts.union(self._as_smaller_files(large_files).drop("block_no"))
        )

    def price_rows(self, only: DataFrame | None = None) -> DataFrame:
        """Read the price rows of both asset classes in one scan, including the ``row_order`` columns.

        ``only`` is an optional materialized table of ``file_path`` values that limits which files are parsed.
        """
        return parse_price_lines(self._price_lines(only))

    def price_files(self) -> DataFrame:
        """Return the ``file_path`` and stored ``path`` of every price file."""
        files = self._list_files() if self._is_scanned else self._files
        return files.where(is_price_file(F.col("file_path"))).select(
            "file_path", F.col("stored_path").alias("path")
        )

    def hidden_files(self) -> DataFrame | None:
        """Return the price files that Spark's batch and streaming sources skip, or ``None`` if nothing is hidden."""
        if not Location(self._spark, self._root).has_match(
            f"{_PRICE_FOLDERS_GLOB}/[_.]*"
        ):
            return None
        return (
            self._list_files()
            .where(is_price_file(F.col("file_path")) & _is_hidden())
            .drop("bytes")
        )

    def rows_of_hidden_files(self, files: DataFrame) -> DataFrame:
        return parse_price_lines(self._lines_by_blocks(files))

    def audit(self) -> DataFrame:
        """Return one audit row per file under the root, including unrecognized files. See ``audit_lines``."""
        return audit_lines(self._list_files().select("file_path"), self._price_lines())

    def arriving_lines(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the text lines of price files as they arrive. See ``parse_price_batch``."""
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch,
            **_CSV_LISTING_OPTIONS,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        return self._price_file_text(
            reader.text(f"{self._root}/{_PRICE_FOLDERS_GLOB}", lineSep="\n")
        )

    def _price_lines(self, only: DataFrame | None = None) -> DataFrame:
        def filter_price_files(
            df: DataFrame, id_column: str = "file_path"
        ) -> DataFrame:
            prices = df.where(is_price_file(F.col("file_path")))
            return (
                prices
                if only is None
                else lookup_join(prices, only, ["file_path"], "left_semi", [id_column])
            )

        lines = split_price_lines(self._texts(filter_price_files(self._whole_files)))
        large_files = filter_price_files(self._large_files)
        if not large_files.where(~_is_hidden()).isEmpty():
            lines = lines.unionByName(
                filter_price_files(self._lines_of_large_files(), "line_no")
            )
        hidden_files = (
            self.hidden_files()
            if self._is_scanned
            else self._large_files.where(_is_hidden())
        )
        if hidden_files is not None and not hidden_files.isEmpty():
            lines = lines.unionByName(
                self._lines_by_blocks(filter_price_files(hidden_files))
            )
        return lines

    def _list_files(self) -> DataFrame:
        path = F.col("path")
        files = list_files(self._spark, self._root)
        return files.select(
            decode_stored_path(path).alias("file_path"),
            path.alias("stored_path"),
            "bytes",
        )

    def _texts(self, files: DataFrame) -> DataFrame:
        """Read whole files as ``file_path`` and ``file_text``, scaling the partition count with their total size."""
        total_cost_bytes = (
            files.agg(F.sum(F.col("bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        num_cores = self._spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(total_cost_bytes / _BYTES_PER_TASK),
            get_partition_count(self._spark),
            2 * num_cores,
        )
        if self._is_scanned:
            contents = files.coalesce(num_partitions)
        else:
            get_shared_folder(self._spark)
            paths = files.select(F.col("stored_path").alias("path")).repartition(
                num_partitions, "path"
            )
            # Sorting by path clusters each symbol's rows, which enables data skipping when later scans filter by symbol.
            contents = read_files(
                paths.sortWithinPartitions("path").checkpoint(), self._root
            )
            contents = contents.withColumn(
                "file_path", decode_stored_path(F.col("path"))
            )
        return contents.select(
            "file_path", F.col("content").cast("string").alias("file_text")
        )

    def _lines_by_blocks(self, files: DataFrame) -> DataFrame:
        partitioned_files = files.repartition(
            get_partition_count(self._spark), "file_path"
        )
        return split_price_lines(
            self._as_smaller_files(partitioned_files), block_no="block_no"
        )

    def _as_smaller_files(self, files: DataFrame) -> DataFrame:
        uri = self._uri
        block_bytes = self._whole_file_bytes

        def split_into_blocks(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                with io.BufferedReader(
                    TaskFolder(uri).open(row["stored_path"])
                ) as stream:
                    yield from read_blocks(stream, row["file_path"], block_bytes)

        blocks = map_files(files, split_into_blocks, BLOCK_SCHEMA).repartition(
            "file_path", "block_no"
        )
        return blocks.select(
            "file_path", "block_no", F.concat("header", "text").alias("file_text")
        )

    def _lines_of_large_files(self) -> DataFrame:
        raw_lines = self._spark.read.options(**_CSV_LISTING_OPTIONS).text(
            self._root, lineSep="\n"
        )
        raw_lines = self._price_file_text(
            raw_lines.where(F.col("_metadata.file_size") > self._whole_file_bytes)
        )
        # Line numbers depend on the input splits, so checkpoint to give both passes the same partitioning.
        get_shared_folder(self._spark)
        lines = _add_line_numbers(raw_lines.checkpoint(eager=False))
        headers = materialize(_extract_headers(lines), "headers")
        return _flag_data_rows(
            lookup_join(lines, headers, ["file_path"], "inner", ["line_no"])
        )

    def _price_file_text(self, raw_lines: DataFrame) -> DataFrame:
        block_no = F.col("_metadata.file_block_start").alias("block_no")
        return (
            self._with_paths(raw_lines)
            .select("file_path", block_no, "value")
            .where(is_price_file(F.col("file_path")))
        )

    def _with_paths(self, scan: DataFrame) -> DataFrame:
        """Add the file's path relative to the root. Filters on it prune files before they are read."""
        depth = len(PurePosixPath(urlsplit(self._uri).path).parts) - 1
        root_uri_pattern = rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
        stored_path = decode_path(
            F.regexp_replace("_metadata.file_path", root_uri_pattern, "")
        )
        # Spark does not treat names like "_a=b.csv" as hidden, so exclude them to avoid reading them twice.
        visible_files = scan.where(~stored_path.rlike(_HIDDEN_FILE_PATTERN))
        return visible_files.withColumns(
            {"stored_path": stored_path, "file_path": decode_stored_path(stored_path)}
        )


def parse_price_batch(batch: DataFrame) -> DataFrame:
    """Parse a micro-batch of ``arriving_lines`` into price rows. Its file limit bounds the header broadcast size."""
    lines = _add_line_numbers(batch)
    return parse_price_lines(
        _flag_data_rows(lines.join(F.broadcast(_extract_headers(lines)), "file_path"))
    )


def _is_hidden() -> Column:
    return F.col("stored_path").rlike(_HIDDEN_FILE_PATTERN)


def _add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Return the non-empty lines with an increasing ``line_no``. A file may span multiple partitions."""
    line_no = F.monotonically_increasing_id().alias("line_no")
    line = F.regexp_replace("value", r"\r\z", "").alias("line")
    return raw_lines.select("file_path", "block_no", line_no, line).where(
        F.col("line") != ""
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("file_path").agg(
        F.min(F.struct("block_no", "line_no", "line")).alias("first")
    )
    layout = parse_header_layout(F.col("first.line"), PRICE_HEADERS).alias("layout")
    return first_lines.select(
        "file_path", F.col("first.line_no").alias("header_line_no"), layout
    )


def _flag_data_rows(lines: DataFrame) -> DataFrame:
    return lines.withColumn("is_row", F.col("line_no") != F.col("header_line_no")).drop(
        "header_line_no"
    )
