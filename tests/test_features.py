import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.operators.cleaning import (
    join_security_names,
    clean_bars,
    fill_unknown_names,
)
from marketbars.operators.features import (
    filter_training_rows,
    with_features,
    with_prior_day_features,
)
from marketbars.operators.per_symbol import CarryState, apply_to_symbols
from marketbars.operators.rolling import RollingSpec
from marketbars.operators.series import BLOCK_ROWS_CONF
from marketbars.operators.smoothing import compute_volume_ewm
from marketbars.schema import FEATURES
from tests.comparison import assert_rows
from tests.made_up import bar, make_bars_df, make_df


def collect_column(df, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.bar_id)]


def compute_feature_values(
    spark, bars: list[dict], feature: str = "vol_moving_avg"
) -> list:
    return collect_column(with_features(clean_bars(make_bars_df(spark, bars))), feature)


def test_moving_average_is_null_for_first_29_bars_per_symbol(spark):
    bars = [bar(day=day, volume=day + 1.0) for day in range(31)] + [
        bar("OTHER", day) for day in range(29)
    ]
    assert (
        compute_feature_values(spark, bars) == [None] * 29 + [15.5, 16.5] + [None] * 29
    )


def test_price_feature_is_mean_over_row_based_window(spark):
    bars = [
        bar(day=7 * week, adj_close=31.0 if week == 29 else 1.0) for week in range(30)
    ]
    assert compute_feature_values(spark, bars, "adj_close_rolling_med")[-1] == 2.0


def test_dropped_rows_are_excluded_from_window(spark):
    bars = [bar(day=day, open_price=None if day == 9 else 0.0) for day in range(31)]
    assert compute_feature_values(spark, bars) == [None] * 29 + [100.0]


@pytest.mark.parametrize("missing", [None, math.nan])
def test_windows_containing_missing_volume_are_null(spark, missing):
    bars = [bar(day=day, volume=missing if day == 34 else 100.0) for day in range(70)]
    assert (
        compute_feature_values(spark, bars)
        == [None] * 29 + [100.0] * 5 + [None] * 30 + [100.0] * 6
    )


def test_extreme_value_causes_no_precision_loss_after_leaving_window(spark):
    bars = [bar(day=day, volume=1e300 if day == 0 else 0.25) for day in range(31)]
    assert compute_feature_values(spark, bars)[-1] == 0.25


def test_training_rows_include_securities_with_missing_names(spark):
    joined_df = join_security_names(
        make_bars_df(spark, [bar(day=day) for day in range(30)]),
        make_df(spark, "symbol_meta", []),
    )
    training_df = filter_training_rows(
        with_features(fill_unknown_names(clean_bars(joined_df)))
    )
    assert_rows(training_df.select("bar_id", "security_name"), [(29, "nan")])


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    bars=st.lists(
        st.tuples(
            st.sampled_from("AAB"),
            st.integers(0, 20),
            st.none() | st.integers(-9, 10**6),
        ),
        min_size=60,
        max_size=140,
    ),
    size=st.integers(1, 67),
    tolerated=st.integers(0, 66),
    block_rows=st.sampled_from([3, 17, 1000]),
)
def test_rolling_statistics_match_reference_implementation(
    spark, configure, bars, size, tolerated, block_rows
):
    configure(BLOCK_ROWS_CONF, block_rows)
    min_present = max(size - tolerated, 1)
    expected = []
    for symbol in "AB":
        ordered = sorted(
            (day, bar_id, volume)
            for bar_id, (sym, day, volume) in enumerate(bars)
            if sym == symbol
        )
        for position, (_, bar_id, _) in enumerate(ordered, start=1):
            non_null_volumes = [
                volume
                for _, _, volume in ordered[:position][-size:]
                if volume is not None
            ]
            if len(non_null_volumes) >= min_present:
                expected.append(
                    (
                        bar_id,
                        statistics.fmean(non_null_volumes),
                        statistics.median(non_null_volumes),
                    )
                )
            else:
                expected.append((bar_id, None, None))

    bars_df = clean_bars(
        make_bars_df(
            spark, [bar(symbol, day, volume=volume) for symbol, day, volume in bars]
        )
    )
    specs = {
        name: RollingSpec("volume", size, min_present, name)
        for name in ("mean", "median")
    }
    assert_rows(
        with_features(bars_df.repartition(3), specs).select("bar_id", *specs), expected
    )


@pytest.mark.parametrize(
    "arguments", [{"size": 0}, {"min_present": 31}, {"statistic": "mode"}]
)
def test_rolling_spec_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        RollingSpec("volume", **arguments)


@pytest.mark.usefixtures("small_blocks")
def test_prior_day_features_do_not_leak_same_day_or_future_data(spark):
    def compute_features(changed_volume: float) -> list:
        bars = [
            bar(day=n // 2, volume=changed_volume if n == 80 else float(n))
            for n in range(100)
        ]
        features_df = with_prior_day_features(clean_bars(make_bars_df(spark, bars)))
        return sorted(features_df.select("bar_id", *FEATURES).collect())

    before = compute_features(80.0)
    after = compute_features(1e6)
    assert before[:82] == after[:82]
    assert all(old != new for old, new in zip(before[82:], after[82:], strict=True))


def test_apply_to_symbols_passes_complete_sorted_groups(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    lengths = {"A": 11, "B": 1, "C": 4}
    bars = [
        bar(symbol, -day, volume=float(day))
        for symbol, days in lengths.items()
        for day in range(days)
    ]

    def concat_volumes(pdf):
        return (
            pdf[["symbol"]]
            .head(1)
            .assign(volumes=" ".join(f"{volume:.0f}" for volume in pdf["volume"]))
        )

    result_df = apply_to_symbols(
        clean_bars(make_bars_df(spark, bars)),
        concat_volumes,
        "symbol string, volumes string",
    )
    assert_rows(
        result_df, [("A", "10 9 8 7 6 5 4 3 2 1 0"), ("B", "0"), ("C", "3 2 1 0")]
    )


def test_apply_to_symbols_rejects_groups_over_row_limit(spark):
    bars_df = clean_bars(make_bars_df(spark, [bar(day=day) for day in range(11)]))
    with pytest.raises(ValueError, match="'AB' has 11 bars"):
        apply_to_symbols(bars_df, lambda pdf: pdf, bars_df.schema, max_whole_rows=10)


@pytest.mark.usefixtures("small_blocks")
def test_carry_state_propagates_across_blocks(spark):
    volumes = [float(day * 37 % 101) for day in range(120)]
    bars_df = clean_bars(
        make_bars_df(
            spark, [bar(day=day, volume=volume) for day, volume in enumerate(volumes)]
        )
    )

    def compute_running_max(pdf, previous_max=0.0):
        return pdf.assign(
            volume=pdf["volume"].cummax().clip(lower=previous_max), block_rows=len(pdf)
        )

    running_max_df = apply_to_symbols(
        bars_df,
        compute_running_max,
        "bar_id bigint, volume double, block_rows bigint",
        columns=["bar_id", "volume"],
        carry=CarryState(lambda pdf: pdf["volume"].max(), max),
    )
    assert collect_column(running_max_df, "volume") == [
        max(volumes[: day + 1]) for day in range(120)
    ]
    assert max(collect_column(running_max_df, "block_rows")) < 30


@pytest.mark.usefixtures("small_blocks")
def test_volume_ewm_propagates_across_all_null_blocks(spark):
    volumes = [None] * 50 + [31.0] + [None] * 60 + [62.0]
    bars_df = clean_bars(
        make_bars_df(
            spark, [bar(day=day, volume=volume) for day, volume in enumerate(volumes)]
        )
    )
    expected = [None] * 50 + [31.0] * 61 + [33.0]
    assert_rows(
        compute_volume_ewm(bars_df).select("bar_no", "volume_ewm"),
        enumerate(expected, start=1),
    )
