"""Restore downloads stored as tables (one row per file) to their original folder layout."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.sources.folders import write_files

# Archives are named by ID, offset and zero-padded so that lexicographic order matches numeric order.
_ID_OFFSET = Decimal(2**63)
_ID_DIGITS = 20


def restore_download(files: DataFrame, folder: str) -> str:
    """Write the rows of a ``price_files`` table as a folder tree and return its root."""
    content = F.col("file_text").cast("binary").alias("content")
    write_files(files.select(F.col("file_path").alias("path"), content), folder)
    return folder


def restore_archives(archives: DataFrame, folder: str) -> str:
    """Write the rows of a ``price_archives`` table as zip files and return their folder."""
    padded_id = F.lpad(
        (F.col("archive_id") + F.lit(_ID_OFFSET)).cast("string"), _ID_DIGITS, "0"
    )
    path = F.concat(padded_id, F.lit(".zip")).alias("path")
    write_files(archives.select(path, F.col("zip_bytes").alias("content")), folder)
    return folder


def parse_archive_id(file_name: Column) -> Column:
    """Parse the ``archive_id`` from a file name generated by ``restore_archives``."""
    shifted_id = file_name.substr(1, _ID_DIGITS).cast(f"decimal({_ID_DIGITS})")
    return (shifted_id - F.lit(_ID_OFFSET)).cast("bigint").alias("archive_id")
