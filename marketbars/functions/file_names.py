"""Derive file types, symbols and tickers from file paths in a download."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.values import is_full_match

# Download subdirectories that contain price files.
ASSET_CLASSES = ("etfs", "stocks")


def is_price_file(path: Column) -> Column:
    return is_full_match(path, rf"(?:{'|'.join(ASSET_CLASSES)})/[^/]*\.csv")


def is_symbol_list(path: Column) -> Column:
    return is_full_match(path, r"symbols[^/]*\.csv")


def file_kind(path: Column) -> Column:
    """Classify a path relative to the download root as ``prices``, ``symbols`` or ``other``."""
    return (
        F.when(is_price_file(path), "prices")
        .when(is_symbol_list(path), "symbols")
        .otherwise("other")
    )


def symbol_of(path: Column) -> Column:
    """Return the file name up to its first dot, so ``AB.A.csv`` and ``AB.B.csv`` both map to ``AB``."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def ticker_of(path: Column) -> Column:
    """Return the file name without ``.csv``, preserving any share class suffix."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.csv\z", "")
