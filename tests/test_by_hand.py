"""Queries on a few rows that are made up for the test, with results worked out by hand."""

import math
from datetime import date, timedelta

import pytest

from marketbars.models.explanation import compute_permutation_errors
from marketbars.queries import (
    evaluation,
    features,
    inputs,
    monitoring,
    quality,
    serving,
)
from marketbars.session import create_small_dataframe
from tests.comparison import assert_rows
from tests.made_up import (
    FIRST_DAY,
    bar,
    make_timestamp,
    make_request,
    update,
    write_tables,
)


def make_stump(feature, threshold, root_value, left_value, right_value):
    split = {
        "feature": feature,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
        "node_value": root_value,
    }
    return [split, {"node_value": left_value}, {"node_value": right_value}]


# The served forest predicts 60, plus 100 for a volume mean above 100, plus 20 for a price mean above 10.
TREES = [
    {"tree_id": 1, "model_name": "served", "nodes": make_stump(0, 100, 150, 100, 300)},
    {"tree_id": 2, "model_name": "served", "nodes": make_stump(1, 10, 50, 20, 60)},
    {"tree_id": 3, "model_name": "candidate", "nodes": [{"node_value": 200}]},
]

# Three training rows:  date        volume mean  price mean  volume  served prediction
#                    A  2022-11-30  100          10          100     60
#                    A  2022-12-01  110          10          400     160
#                    B  2023-01-09  50           20          50      80
HISTORY = [
    *(bar("A", day) for day in range(30)),
    bar("A", 30, volume=400),
    *(
        bar("B", day, asset_class="etfs", volume=50, adj_close=20)
        for day in range(40, 70)
    ),
    bar("C"),
]
SERVED_ERRORS = ((40 + 240 + 30) / 3, (40**2 + 240**2 + 30**2) / 3)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, bars=(), **tables):
        bars_with_ids = [row | {"bar_id": bar_id} for bar_id, row in enumerate(bars)]
        return query(
            spark,
            write_tables(
                tmp_path, daily_bars=bars_with_ids, forest_trees=TREES, **tables
            ),
        )

    return run_query


def listings(*pairs):
    return [{"symbol": symbol, "security_name": name} for symbol, name in pairs]


def test_reconcile_symbols_reports_counts_and_status(run):
    symbol_meta = listings(
        ("A", "a"), ("B", "b"), ("B", "b"), ("C", None), ("E", "e"), (None, "x")
    )
    assert_rows(
        run(quality.reconcile_symbols, map(bar, "ABBCD"), symbol_meta=symbol_meta),
        [
            ("A", 1, 1, 1, 1, "ok"),
            ("B", 2, 2, 1, 4, "listed_twice"),
            ("C", 1, 1, 0, 1, "no_name"),
            ("D", 1, 0, 0, 1, "unlisted"),
            ("E", 0, 1, 1, 0, "no_bars"),
        ],
    )


def test_validate_bars_reports_quarantine_reasons(run):
    bars = [
        bar(),
        bar(),
        bar(
            trade_date="2023-02-30",
            close_price=float("nan"),
            adj_close=0,
            volume=-1,
            low_price=11,
        ),
        bar(day=1, high_price=None, open_price=99),
        bar(day=2, close_price=10.5),
    ]
    assert_rows(
        run(quality.validate_bars, bars),
        [
            (0, "AB", "repeated_day"),
            (2, "AB", "bad_date,missing_number,bad_price,bad_volume,bad_range"),
            (3, "AB", "missing_number"),
            (4, "AB", "bad_range"),
        ],
    )


def test_contributions_sum_to_prediction(run):
    requests = [
        make_request(1, volume="101", price="10"),
        make_request(1, volume="101", price="10"),
        make_request(2, volume="-1"),
    ]
    assert_rows(
        run(serving.prediction_contributions, predict_requests=requests),
        [(1, 100, 75, -15, 160)],
    )


def test_replay_probe_log_compares_predictions_per_run(run):
    calls = [
        {
            "call_id": call_id,
            "run_id": run_id,
            "vol_moving_avg": 1,
            "adj_close_rolling_med": 1,
            "vol_prediction": body,
        }
        for call_id, (run_id, body) in enumerate(
            [(1, "62\n"), (1, "100"), (1, "inf"), (2, None)]
        )
    ]
    assert_rows(
        run(monitoring.replay_probe_log, probe_log=calls),
        [(1, 3, 2, 1, 21, 40), (2, 1, 0, 0, None, None)],
    )


def test_frequent_requests_are_grouped_by_numeric_value(run):
    raw_pairs = [("25", "0"), ("25.0", "-0.0"), ("2.5e1", "0")] * 2 + [
        (str(100 + n), "1") for n in range(994)
    ]
    requests = [
        make_request(i, volume=volume, price=price)
        for i, (volume, price) in enumerate(raw_pairs)
    ]
    assert_rows(
        run(
            monitoring.approx_frequent_requests,
            predict_requests=requests + requests[-1:] * 9,
        ),
        [(25, 0, 6)],
    )


def test_feature_permutation_spans_arrow_batches(spark, run, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    schema = "vol_moving_avg double, adj_close_rolling_med double, volume double"
    df = create_small_dataframe(spark, [(1, 1, 60), (200, 20, 180)], schema)
    assert_rows(
        compute_permutation_errors(df, run(inputs.forest), ["volume"]),
        [("vol_moving_avg", 2, 0, 100), ("adj_close_rolling_med", 2, 0, 20)],
    )


def test_stored_model_errors_include_moving_average_baseline(run):
    assert_rows(
        run(evaluation.stored_model_errors, HISTORY),
        [
            ("served", 3, *SERVED_ERRORS),
            ("candidate", 3, 150, (100**2 + 200**2 + 150**2) / 3),
            ("moving_average", 3, 290 / 3, 290**2 / 3),
        ],
    )


def test_candidate_wins_only_with_strictly_lower_error(run):
    tied_bars = [bar("TIE", day, volume=180) for day in range(30)]
    assert_rows(
        run(evaluation.compare_stored_models, HISTORY + tied_bars),
        [("A", 2, 140, 150, 1), ("B", 1, 30, 150, 0), ("TIE", 1, 20, 20, 0)],
    )


def test_errors_by_segment_have_subtotals(run):
    stock_metrics = (2, 250, 110, 140, 29600)
    etf_metrics = (1, 50, 80, 30, 900)
    assert_rows(
        run(evaluation.errors_by_segment, HISTORY),
        [
            *(
                (*segment, *stock_metrics)
                for segment in [("stocks", "2022"), ("stocks", "all"), ("all", "2022")]
            ),
            *(
                (*segment, *etf_metrics)
                for segment in [("etfs", "2023"), ("etfs", "all"), ("all", "2023")]
            ),
            ("all", "all", 3, 550 / 3, 100, *SERVED_ERRORS),
        ],
    )


def test_error_by_tree_count_uses_first_n_trees(run):
    assert_rows(
        run(evaluation.error_by_tree_count, HISTORY),
        [(1, 50, (100**2 + 50**2) / 3), (2, *SERVED_ERRORS)],
    )


def test_partial_dependence_leaves_other_feature_unchanged(run):
    assert_rows(
        run(evaluation.partial_dependence, HISTORY),
        [
            *(("vol_moving_avg", 10**power, 160 + 20 / 3) for power in range(3, 10)),
            *(("adj_close_rolling_med", price, 60 + 100 / 3) for price in (1, 3, 10)),
            *(
                ("adj_close_rolling_med", price, 80 + 100 / 3)
                for price in (30, 100, 300, 1000)
            ),
        ],
    )


def test_latest_forecast_does_not_fall_back_to_earlier_bars(run):
    assert_rows(
        run(
            serving.latest_volume_forecast,
            [*HISTORY, bar("B", 70, volume=None, adj_close=50)],
        ),
        [
            ("A", date(2022, 12, 1), 110, 10, 160),
            ("B", date(2023, 1, 10), None, 21, None),
            ("C", FIRST_DAY, None, None, None),
        ],
    )


def test_new_bars_are_scored_from_latest_strictly_earlier_bar(run):
    updates = [
        *[update(1, 0, "A", 30, volume=7)] * 2,
        update(2, 0, "A", 99, volume=math.nan),
        update(3, 0, "C", 1),
        update(4, 0, "NEW"),
        update(5, 0, "A", trade_date=""),
    ]
    assert_rows(
        run(serving.score_new_bars, HISTORY, bar_updates=updates),
        [
            (1, "A", 7, date(2022, 11, 30), 100, 10, 60),
            (2, "A", None, date(2022, 12, 1), 110, 10, 160),
            (3, "C", 100, FIRST_DAY, None, None, None),
            (4, "NEW", 100, None, None, None, None),
        ],
    )


def test_spikes_are_ranked_by_ratio_and_then_by_id(run):
    bars = [*(bar("A", min(i, 29)) for i in range(40)), bar("A", 29, volume=400)]
    zero_volume_bars = [bar("IDLE", day, volume=0) for day in range(31)]
    trade_date = date(2022, 11, 30)
    assert_rows(
        run(features.volume_spikes, bars + zero_volume_bars),
        [
            (trade_date, 1, 40, "A", 400 / 110),
            *((trade_date, rank, 27 + rank, "A", 1) for rank in range(2, 11)),
        ],
    )


def test_same_date_bars_share_calendar_window(run):
    bars = [
        bar(),
        bar(day=29, volume=200),
        bar(day=29, volume=300),
        bar(day=30, volume=400, adj_close=40),
        bar(day=30, low_price=None),
    ]
    assert_rows(
        run(features.calendar_window_features, bars),
        [
            (0, "AB", FIRST_DAY, 1, None, None),
            (1, "AB", date(2022, 11, 30), 3, 200, 10),
            (2, "AB", date(2022, 11, 30), 3, 200, 10),
            (3, "AB", date(2022, 12, 1), 3, 300, 20),
        ],
    )


def test_share_classes_have_separate_series_and_names(run):
    bars = [
        *(bar(day=day, source_file="stocks/AB.A.csv") for day in range(30)),
        bar(day=29, source_file="stocks/AB.A.csv", volume=400),
        bar(source_file="stocks/AB.B.csv"),
    ]
    symbol_meta = listings(("AB.A", "b"), ("AB.A", "B"), ("AB.A", None), ("AB", "x"))
    assert_rows(
        run(features.share_class_features, bars, symbol_meta=symbol_meta),
        [
            *(
                ("AB.A", FIRST_DAY + timedelta(day), day, "B", None, None)
                for day in range(29)
            ),
            ("AB.A", date(2022, 11, 30), 30, "B", 110, 10),
            ("AB.B", FIRST_DAY, 31, None, None, None),
        ],
    )


def test_missing_values_are_counted_after_the_join(run):
    bars = [
        bar("A", volume=math.nan),
        bar("B", trade_date=None, open_price=None),
        bar("C", trade_date=""),
    ]
    null_counts = dict.fromkeys(
        ["symbol", "high_price", "low_price", "close_price", "adj_close"], 0
    )
    null_counts |= {"security_name": 2, "trade_date": 1, "open_price": 1, "volume": 2}
    assert_rows(
        run(
            quality.null_census,
            bars,
            symbol_meta=listings(("A", "a"), ("A", None), ("C", "")),
        ),
        [(column, count, 4) for column, count in null_counts.items()],
    )


def test_single_bar_from_another_file_causes_29_mixed_windows(run):
    bars = [
        bar(source_file="stocks/AB.A.csv"),
        *(bar(day=day, source_file="stocks/AB.B.csv") for day in range(40)),
        bar("C"),
        bar("C", source_file="etfs/C.csv", open_price=None),
    ]
    assert_rows(run(quality.merged_series_report, bars), [("AB", 2, 41, 40, 1, 29)])


def test_funnel_counts_dropped_rows_at_first_failing_stage(run):
    bars = [
        bar(trade_date="", open_price=None),
        bar(trade_date=""),
        *(bar(day=day) for day in [*range(30), 31, 33]),
        bar(day=30, high_price=None),
        bar(day=32, volume=math.nan),
    ]
    assert_rows(run(quality.training_row_funnel, bars), [("AB", 36, 1, 1, 29, 3, 2)])


def test_prediction_spread_across_trees(run):
    requests = [
        *[make_request(1, volume="101", price="10")] * 2,
        make_request(2, volume="inf"),
    ]
    assert_rows(
        run(serving.prediction_spread, predict_requests=requests),
        [(1, 160, 140, 20, 300)],
    )


def test_drift_is_zero_until_requests_fall_outside_training_bins(run):
    baseline_requests = [
        make_request(volume, volume=str(volume)) for volume in (50, 100, 110, 110)
    ]
    drifted_requests = [
        make_request(1, 24 * 60, volume="111"),
        make_request(2, 24 * 60, volume="-1"),
    ]
    epsilon = 0.0001
    expected_psi = 3 * (epsilon - 1 / 3) * math.log(epsilon * 3) + (
        1 - epsilon
    ) * math.log(1 / epsilon)
    assert_rows(
        run(
            monitoring.request_drift,
            HISTORY,
            predict_requests=baseline_requests + drifted_requests,
        ),
        [(date(2024, 3, 10), 3, 0), (date(2024, 3, 11), 1, expected_psi)],
    )


def test_http_calls_are_routed_decoded_and_validated_in_that_order(run):
    calls = [
        ("POST", "/predict/?vol_moving_avg=1", "not_found", None),
        ("get", "/predict", "bad_method", None),
        ("GET", "/predict?VOL_MOVING_AVG=1&adj_close_rolling_med=x", "missing", None),
        ("GET", "/predict?vol_moving_avg&vol_moving_avg=1", "not_numeric", None),
        (
            "GET",
            "/predict?vol_moving_avg=1e+2&adj_close_rolling_med=1",
            "not_numeric",
            None,
        ),
        (
            "GET",
            "/predict?vol_moving_avg=-inf&adj_close_rolling_med=1",
            "negative",
            None,
        ),
        (
            "GET",
            "/predict?vol_moving_avg=1&adj_close_rolling_med=nan",
            "not_finite",
            None,
        ),
        (
            "HEAD",
            "/predict?adj_close_rolling_med=+11&x=%zz&vol%5Fmoving_avg=2e%2B2",
            "ok",
            180,
        ),
    ]
    log = [
        {"line_id": line_id, "http_method": call[0], "url": call[1]}
        for line_id, call in enumerate(calls)
    ]
    expected = [(line_id, *call[2:]) for line_id, call in enumerate(calls)]
    assert_rows(run(serving.replay_access_log, access_log=log), expected)


def test_latency_stats_include_failed_calls(run):
    calls = [
        (0, "5\n", 4),
        (0, "inf", 1),
        (0, "refused", 2),
        (0, "6", 3),
        (0, None, None),
        (24 * 60, "7", math.nan),
    ]
    log = [
        {
            "call_id": call_id,
            "run_id": 1,
            "sent_at": make_timestamp(offset_minutes),
            "vol_prediction": body,
            "duration_s": duration,
        }
        for call_id, (offset_minutes, body, duration) in enumerate(calls)
    ]
    latency_stats = (4, 2.5, 1, 2, 4, 4)
    assert_rows(
        run(monitoring.probe_log_summary, probe_log=log),
        [
            ("2024-03-10", 5, 2, *latency_stats),
            ("2024-03-11", 1, 1, 0, *[None] * 5),
            ("all", 6, 3, *latency_stats),
        ],
    )
