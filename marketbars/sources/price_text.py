"""Source-independent parsing and auditing of price files and symbol lists.

Folder, archive and stream sources all convert price files to *price lines*: one row per non-empty line,
with its ``file_path``, its position in the file (``block_no``, then ``line_no``), the ``layout`` of that
file's header and ``is_row``, which is false for the header itself. All downstream logic is shared.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.csv_text import (
    parse_header_layout,
    split_cells,
    split_lines,
    split_records,
)
from marketbars.functions.file_names import (
    file_kind,
    is_price_file,
    is_symbol_list,
    symbol_of,
)
from marketbars.functions.values import parse_date, parse_decimal
from marketbars.schema import LISTING_HEADERS, NUMERIC_COLUMNS, PRICE_HEADERS

LINE_ORDER = ("file_path", "block_no", "line_no")

# Maximum size of a price file that is parsed in a single task.
WHOLE_FILE_BYTES = 8 << 20

# Strings that represent a missing value in price files.
NULL_MARKERS = ("", "null", "nan", "NA", "N/A")


def split_price_lines(files: DataFrame, block_no: str | None = None) -> DataFrame:
    """Split whole files (``file_path``, ``file_text``) into price lines. An empty file yields one null line.

    If ``block_no`` names a column, each input row is one block of a file and includes the header.
    """
    block_no_col = (
        (F.col(block_no) if block_no else F.lit(0)).cast("bigint").alias("block_no")
    )
    lines = F.col("lines")
    return (
        files.select(
            "file_path", block_no_col, split_lines(F.col("file_text")).alias("lines")
        )
        .withColumn("layout", parse_header_layout(F.get(lines, 0), PRICE_HEADERS))
        .select(
            "file_path",
            "block_no",
            "layout",
            F.posexplode_outer(lines).alias("line_no", "line"),
        )
        .withColumn("is_row", F.col("line_no") > 0)
    )


def _with_named_cells(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add ``cells`` and one string column per entry in ``headers``, null where the cell is missing or empty."""
    string_cols = {
        name: F.nullif(F.get("cells", F.col("layout")[name]), F.lit(""))
        for name in headers
    }
    return lines.withColumn("cells", split_cells(F.col("line"))).withColumns(
        string_cols
    )


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse price lines into ``symbol``, the raw date string and six numeric columns (null if not a decimal)."""
    numeric_cols = {name: parse_decimal(F.col(name)) for name in NUMERIC_COLUMNS}
    return (
        _with_named_cells(lines.where("is_row"), PRICE_HEADERS)
        .withColumns({"symbol": symbol_of(F.col("file_path")), **numeric_cols})
        .drop("layout", "line", "is_row", "cells")
    )


def parse_listings(files: DataFrame) -> DataFrame:
    """Parse ``symbol`` and ``security_name`` from the symbol lists in a DataFrame of whole files.

    Only empty cells are treated as null: ``NA`` and ``007`` are valid tickers.
    """
    records = F.col("records")
    listing_lines = (
        files.where(is_symbol_list(F.col("file_path")))
        .select(split_records(F.col("file_text")).alias("records"))
        .withColumn("layout", parse_header_layout(F.get(records, 0), LISTING_HEADERS))
        .select("layout", F.posexplode_outer(records).alias("line_no", "line"))
        .where(F.col("line_no") > 0)
    )
    return _with_named_cells(listing_lines, LISTING_HEADERS).select(*LISTING_HEADERS)


def audit_files(
    files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Run ``audit_lines`` on a DataFrame of whole files, repartitioning the lines of large files across tasks."""
    price_files = files.where(is_price_file(F.col("file_path")))
    is_large = F.octet_length("file_text") > whole_file_bytes
    large_file_lines = split_price_lines(price_files.where(is_large)).repartition(
        "file_path", "line_no"
    )
    return audit_lines(
        files.select("file_path"),
        split_price_lines(price_files.where(~is_large)).unionByName(large_file_lines),
    )


def audit_lines(paths: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``kind`` and, for price files, the header state and data quality counts."""
    path = F.col("file_path")

    def is_invalid_number(cell: Column) -> Column:
        return ~cell.isin(*NULL_MARKERS) & parse_decimal(cell).isNull()

    is_row = F.col("is_row")
    count_exprs = {
        "row_count": F.count_if(is_row),
        "ragged_rows": F.count_if(
            is_row & (F.array_size("cells") != F.col("layout.width"))
        ),
        "bad_dates": F.count_if(is_row & parse_date(F.col("trade_date")).isNull()),
        "junk_cells": sum(
            F.count_if(is_row & is_invalid_number(F.col(name)))
            for name in NUMERIC_COLUMNS
        ),
    }
    counts_by_file = (
        _with_named_cells(lines, PRICE_HEADERS)
        .groupBy(path, "layout")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    audit_exprs = {"header_state": _classify_header(F.col("layout"))} | {
        name: F.zeroifnull(name) for name in count_exprs
    }
    return paths.join(counts_by_file, "file_path", "left").select(
        path,
        file_kind(path).alias("kind"),
        *(
            F.when(is_price_file(path), expr).alias(name)
            for name, expr in audit_exprs.items()
        ),
    )


def _classify_header(layout: Column) -> Column:
    positions = F.array(*(layout[name] for name in PRICE_HEADERS))
    expected_positions = list(range(len(PRICE_HEADERS)))
    return (
        F.when(layout["width"].isNull(), "none")
        .when(F.array_min(positions) < 0, "incomplete")
        .when(
            (positions == F.lit(expected_positions))
            & (layout["width"] == len(expected_positions)),
            "standard",
        )
        .otherwise("rearranged")
    )
