import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketbars.functions.csv_text import split_cells, split_lines, split_records
from marketbars.functions.file_names import file_kind, symbol_of, ticker_of
from marketbars.functions.search import encode_boundary, with_bucket_index
from marketbars.functions.urls import get_query_param
from marketbars.functions.values import parse_date, parse_decimal, parse_float
from marketbars.session import create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts a column function's output for each input string, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_maps(column_fn, expected: dict) -> None:
        input_df = create_small_dataframe(
            spark, [(text,) for text in expected], "text string"
        ).repartition(1)
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect())
            == expected
        )

    return assert_maps


def test_parse_date_accepts_only_valid_dates_in_exact_format(check):
    invalid = [None, "", "2023-02-29", "0000-01-01", "2023-1-05", "2023-11"]
    invalid += [" 2023-01-05", "2023-01-05\n", "2023-01-05T"]
    check(
        parse_date,
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
        | dict.fromkeys(invalid),
    )


def test_parse_decimal_rejects_malformed_and_java_specific_literals(check):
    numbers = {
        "1200.0": 1200.0,
        "1.2e+03": 1200.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "1e999": math.inf,
    }
    check(
        parse_decimal,
        numbers
        | dict.fromkeys(
            ["", ".", "1e", "12d", "0x1p4", " 1", "1\n", "nan", "inf", "1,250"]
        ),
    )


def test_parse_float_accepts_ascii_whitespace_and_special_values(check):
    numbers = {" \t5\r\n\x0b\x0c": 5.0, "+INF": math.inf, " -Infinity\n": -math.inf}
    check(
        parse_float,
        numbers | dict.fromkeys(["5\xa0", "\x005", "infinit", "9" * 100_000 + "x"]),
    )
    check(
        lambda text: F.isnan(parse_float(text)),
        {"nan": True, "-NaN ": True, "nano": False},
    )


def test_file_kind_requires_exact_path_pattern(check):
    others = [
        "stocks/A.CSV",
        "stocks/A.csv.bak",
        "stocks/old/A.csv",
        "bonds/A.csv",
        "old/symbols.csv",
        "etfs/A.csv\n",
    ]
    kinds = {
        "etfs/A.csv": "prices",
        "stocks/symbols.csv": "prices",
        "symbols_1.csv": "symbols",
    }
    check(file_kind, kinds | dict.fromkeys(others, "other"))


def test_symbol_strips_share_class_and_ticker_keeps_it(check):
    check(
        symbol_of, {"stocks/AB.A.csv": "AB", "etfs/A B+.csv": "A B+", "stocks/.csv": ""}
    )
    check(
        ticker_of, {"stocks/AB.A.csv": "AB.A", "x/A.csv.csv": "A.csv", "A.txt": "A.txt"}
    )


def test_csv_splitting_respects_quotes(check):
    check(
        split_cells, {"a,,b,": ["a", "", "b", ""], '"a,""b""",c,""': ['a,"b"', "c", ""]}
    )
    check(split_lines, {"﻿\r\na\r\n\n \nb": ["a", " ", "b"], "": []})
    long_cell = '"' + 'x""\n' * 50_000 + '"'
    check(
        split_records,
        {'a,"b\r\nc"\r\n\nd': ['a,"b\r\nc"', "d"], long_cell: [long_cell]},
    )


def test_get_query_param_returns_first_match_and_preserves_invalid_escapes(check):
    values = {
        "/p?a_b=1&a_b=2": "1",
        "/p?a_b&a_b=2": "",
        "/p?x=1&a%5fb=%C3%A9+%2B=": "é +=",
        "/p?a_b=100%&x": "100%",
        "/p?a_b=%zz%4": "%zz%4",
    }
    check(
        lambda url: get_query_param(url, "a_b"),
        values | dict.fromkeys(["/p", "/p&a_b=1", "/p?A_B=1", "/p?a_bc=1"]),
    )


def test_bucket_index_handles_thousands_of_boundaries(spark):
    df = spark.range(-2, 100_010)
    boundaries = [
        text
        for (text,) in spark.range(0, 100_000, 5)
        .select(encode_boundary(["id"]))
        .collect()
    ]
    actual = with_bucket_index(df, "below", ["id"], boundaries).toArrow().to_pydict()
    assert actual["below"] == [
        min(max(math.ceil(value / 5), 0), len(boundaries)) for value in actual["id"]
    ]


def test_bucket_index_orders_by_multiple_columns_with_nulls_first(spark):
    sorted_rows = [
        (name, value)
        for name in (None, "", "A", "B")
        for value in (None, -1.0, 0.0, math.inf, math.nan)
    ]
    df = spark.createDataFrame(sorted_rows, "name string, value double")
    boundaries = [text for (text,) in df.select(encode_boundary(df.columns)).collect()][
        ::3
    ]
    actual = with_bucket_index(df, "below", df.columns, boundaries).collect()
    assert [row.below for row in actual] == [
        math.ceil(i / 3) for i in range(len(sorted_rows))
    ]
