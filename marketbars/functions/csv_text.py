"""CSV parsing for files whose schemas vary.

Spark's CSV source applies one schema to all files by position. Downloads reorder, omit and add
columns per file, so fields are resolved against each file's own header instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTE = '"'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+"?+)*+),'
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+)++'


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, dropping empty lines."""
    terminated_text = F.concat(_strip_bom(text), F.lit("\n"))
    return F.array_remove(
        F.split(F.replace(terminated_text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_records(text: Column) -> Column:
    """Like ``split_lines``, but preserves line breaks inside quoted fields."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted field values. Records with no quotes, the common case, use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains(_QUOTE), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith(_QUOTE) & cell.endswith(_QUOTE)
    return F.when(
        is_quoted, F.replace(inner, F.lit(_QUOTE * 2), F.lit(_QUOTE))
    ).otherwise(cell)


def parse_header_layout(header: Column, header_by_column: Mapping[str, str]) -> Column:
    """Return a struct of the header's ``width`` and each requested column's zero-based index, or -1 if missing."""
    names = split_cells(header)
    positions = [
        (F.array_position(names, label) - 1).cast("int").alias(name)
        for name, label in header_by_column.items()
    ]
    return F.struct(F.array_size(names).alias("width"), *positions)
