"""Clean raw price rows into typed bars and enrich them with security names."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.values import is_present, nan_to_null, parse_date
from marketbars.operators.joins import lookup_join
from marketbars.schema import NUMERIC_COLUMNS, UNKNOWN_NAME


def join_security_names(
    df: DataFrame, listings: DataFrame, id_cols: Sequence[str] = ("bar_id",)
) -> DataFrame:
    """Left-join ``security_name`` on an exact symbol match. Duplicate listings produce duplicate rows."""
    return lookup_join(
        df, listings.select("symbol", "security_name"), ["symbol"], "left", id_cols
    )


def fill_unknown_names(df: DataFrame) -> DataFrame:
    """Fill null security names with a placeholder so those rows are not dropped from training."""
    return df.fillna({"security_name": UNKNOWN_NAME})


def all_present(*columns: str) -> Column:
    """Return a condition that is true when none of the numeric ``columns`` is null or NaN."""
    return reduce(and_, (is_present(F.col(name)) for name in columns))


def normalize_bar_types(df: DataFrame) -> DataFrame:
    """Parse ``trade_date`` (null if invalid) and replace NaN with null, without dropping rows."""
    return _normalize_columns(df, parse_date(F.col("trade_date")))


def clean_bars(df: DataFrame, required: tuple[str, ...] = ("open_price",)) -> DataFrame:
    """Keep rows with a valid date and all ``required`` values, and normalize their types. Does not deduplicate."""
    raw_date = F.col("trade_date")
    return _normalize_columns(
        df.where(all_present(*required) & parse_date(raw_date).isNotNull()),
        raw_date.try_cast("date"),
    )


def _normalize_columns(df: DataFrame, trade_date: Column) -> DataFrame:
    return df.withColumns(
        {"trade_date": trade_date}
        | {name: nan_to_null(F.col(name)) for name in NUMERIC_COLUMNS}
    )


def rejection_reason() -> Column:
    """Return the reason ``clean_bars`` rejects a raw row (``no_open`` or ``bad_date``), or null if it is valid."""
    return F.when(~all_present("open_price"), "no_open").when(
        parse_date(F.col("trade_date")).isNull(), "bad_date"
    )


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_bars`` rejects, with an added ``reason`` column."""
    return df.withColumn("reason", rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def get_invalid_date_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows with a missing or invalid ``trade_date``."""
    return df.where(parse_date(F.col("trade_date")).isNull())
