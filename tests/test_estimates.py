"""Check that sketches and random samples stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from marketbars.operators.probes import (
    LATENCY_PERCENTILES,
    PROBE_RANGES,
    generate_random_pairs,
)
from marketbars.queries import (
    evaluation,
    inputs,
    monitoring,
    quality,
    serving,
    steps_sql,
)
from marketbars.schema import FEATURES
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    values: pd.Series, estimate: float, quantile: float, error: float
) -> None:
    is_close = np.isclose(values, estimate, rtol=1e-12, atol=0)
    assert is_close.any()
    assert ((values < estimate) & ~is_close).sum() <= (quantile + error) * len(
        values
    ) + 1
    assert ((values < estimate) | is_close).sum() >= (quantile - error) * len(
        values
    ) - 1


def test_approx_split_candidates_within_error_bound(spark, data_dir):
    training_pdf = run_sql(data_dir, steps_sql.TRAINING_ROWS).to_pandas()
    splits = quality.approx_split_candidates(spark, data_dir).collect()
    assert len({split[:2] for split in splits}) == len(splits) == 3 * 31
    for split in splits:
        assert split.row_count == len(training_pdf)
        assert_near_quantile(
            training_pdf[split.column_name],
            split.boundary,
            split.cut_no / 32,
            error=0.001,
        )


def test_approx_latency_percentiles_within_error_bound(spark, data_dir):
    probes_pdf = pd.read_parquet(f"{data_dir}/probe_log.parquet").dropna(
        subset="duration_s"
    )
    hourly_stats = monitoring.approx_latency_percentiles(spark, data_dir).collect()
    assert {
        row.hour_of_day: row.timed for row in hourly_stats
    } == probes_pdf.sent_at.dt.hour.value_counts().to_dict()
    for row in hourly_stats:
        durations = probes_pdf.duration_s[probes_pdf.sent_at.dt.hour == row.hour_of_day]
        for name, quantile in LATENCY_PERCENTILES.items():
            assert_near_quantile(durations, row[name], quantile, error=0.002)


def test_approx_active_symbols_within_error_bound(spark, data_dir):
    traded_pdf = (
        run_sql(data_dir, steps_sql.CLEANED_BARS).to_pandas().query("volume > 0")
    )
    dates = traded_pdf.trade_date.map(str)
    period_pdfs = [
        traded_pdf.assign(period=period)
        for period in (dates.str[:7], dates.str[:4], "all")
    ]
    by_period = pd.concat(period_pdfs).groupby("period")
    actual_pdf = (
        quality.approx_active_symbols(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("period")
    )
    assert actual_pdf.bar_count.to_dict() == by_period.size().to_dict()
    assert actual_pdf.active_symbols.to_dict() == pytest.approx(
        by_period.symbol.nunique().to_dict(), rel=0.05, abs=2
    )


def test_permutation_importance_matches_mean_mae_of_random_permutations(
    spark, medium_dir
):
    training_pdf = run_sql(medium_dir, steps_sql.TRAINING_ROWS).to_pandas()
    forest = inputs.forest(spark, medium_dir)
    rng = np.random.default_rng(0)

    def compute_mae(pdf: pd.DataFrame) -> float:
        return (
            (pdf.volume - forest.predict(*(pdf[name].to_numpy() for name in FEATURES)))
            .abs()
            .mean()
        )

    importances = evaluation.permutation_importance(spark, medium_dir).collect()
    assert {row.feature_name for row in importances} == set(FEATURES)
    for name, row_count, mae, shuffled_mae in importances:
        trial_maes = [
            compute_mae(
                training_pdf.assign(**{name: rng.permutation(training_pdf[name])})
            )
            for _ in range(10)
        ]
        assert (row_count, mae) == (
            len(training_pdf),
            pytest.approx(compute_mae(training_pdf)),
        )
        assert shuffled_mae == pytest.approx(np.mean(trial_maes), rel=0.1)


def test_probes_are_uniform_independent_and_deterministic(spark, configure):
    count = 40_000
    pairs_pdf = generate_random_pairs(spark, count).toArrow().to_pandas()
    assert pairs_pdf.draw_no.tolist() == list(range(1, count + 1))
    for name, (low, high) in PROBE_RANGES.items():
        bin_counts, _ = np.histogram(pairs_pdf[name], bins=10, range=(low, high))
        assert bin_counts.sum() == count
        assert np.abs(bin_counts - count / 10).max() <= 1.5 * math.sqrt(count)
    assert abs(
        pairs_pdf.vol_moving_avg.corr(pairs_pdf.adj_close_rolling_med)
    ) <= 5 / math.sqrt(count)
    configure("spark.sql.leafNodeDefaultParallelism", 3)
    assert generate_random_pairs(spark, count).toArrow().to_pandas().equals(pairs_pdf)


def test_probe_predictions_match_model_output(spark, small_dir):
    probes_pdf = serving.probe_model(spark, small_dir).toArrow().to_pandas()
    assert len(probes_pdf) == len(pd.read_parquet(f"{small_dir}/probe_log.parquet"))
    expected = inputs.forest(spark, small_dir).predict(
        *(probes_pdf[name].to_numpy(float) for name in FEATURES)
    )
    assert probes_pdf.vol_prediction.tolist() == expected.tolist()
