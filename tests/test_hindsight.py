"""Test live (point-in-time) and final means, with each symbol's timeline in one block or split across several."""

import math
import random
from datetime import date, datetime

import pytest

from marketbars.operators.hindsight import compute_live_and_final_means
from marketbars.operators.joins import BROADCAST_THRESHOLD_CONF
from marketbars.operators.series import BLOCK_ROWS_CONF
from tests.comparison import assert_rows
from tests.made_up import bar, make_bars_df, make_df, update


@pytest.fixture(
    params=[0, 10, 150],
    ids=["one timeline", "tiny timelines, salted", "timelines of many days"],
)
def means_of(spark, configure, request):
    configure(BLOCK_ROWS_CONF, request.param)
    if request.param == 10:
        configure(BROADCAST_THRESHOLD_CONF, 0)
    return lambda bars, updates: compute_live_and_final_means(
        make_bars_df(spark, bars), make_df(spark, "bar_updates", updates)
    )


def test_late_restated_and_simultaneous_updates_with_skewed_dates(means_of):
    rng = random.Random(1)

    def generate_bar_fields() -> dict:
        day = rng.choice([40, 41, rng.randrange(150)])
        source_file = f"stocks/AB.{rng.randrange(70 if day in (40, 41) else 2)}.csv"
        return {
            "day": day,
            "source_file": source_file,
            "volume": rng.random(),
            "adj_close": rng.random(),
        }

    bars = [bar(**generate_bar_fields()) for _ in range(250)]
    updates = [
        update(update_id, rng.randrange(12), **generate_bar_fields())
        for update_id in range(200)
    ]

    def compute_means_as_of(target: dict, cutoff: datetime) -> list[float | None]:
        received = sorted(
            (row for row in updates if row["received_at"] < cutoff),
            key=lambda row: row["received_at"],
        )
        latest_by_key = {
            (row["trade_date"], row["source_file"]): row for row in bars + received
        }
        window = [
            latest_by_key[key]
            for key in sorted(latest_by_key)
            if key[0] < target["trade_date"]
        ][-30:]
        sums = (
            math.fsum(row[name] for row in window) for name in ("volume", "adj_close")
        )
        return [total / 30 if len(window) == 30 else None for total in sums]

    expected = [
        (row["update_id"], "AB", date.fromisoformat(row["trade_date"]))
        + (
            *compute_means_as_of(row, row["received_at"]),
            *compute_means_as_of(row, datetime.max),
        )
        for row in updates
    ]
    assert_rows(means_of(bars, updates + updates[::3]), expected)


def test_null_symbols_source_files_ids_and_timestamps(means_of):
    # The null keys and the malformed date are synthetic test data.
    symbols = [None, "FILE", "ID", "TIME"]
    bars = [bar(symbol, day) for symbol in symbols for day in range(30)]
    bars += [
        bar("FILE", 30, source_file=None, volume=130.0),
        bar("ID", 30, bar_id=None),
    ]
    updates = [
        update(update_id, 0, symbol, 31) for update_id, symbol in enumerate(symbols)
    ]
    updates += [
        update(1000, 0, "TIME", 29, volume=160.0) | {"received_at": None},
        update(1001, 0, trade_date="?"),
    ]
    means_df = means_of(bars, updates).select("symbol", "live_vol_avg", "final_vol_avg")
    assert_rows(
        means_df,
        [
            (None, None, None),
            ("FILE", 101.0, 101.0),
            ("ID", None, None),
            ("TIME", 102.0, 102.0),
        ],
    )


def test_empty_tables(spark):
    empty_bars_df = make_bars_df(spark, [])
    empty_updates_df = make_df(spark, "bar_updates", [])
    assert compute_live_and_final_means(
        make_bars_df(spark, [bar()]), empty_updates_df
    ).isEmpty()
    means_df = compute_live_and_final_means(
        empty_bars_df, make_df(spark, "bar_updates", [update(1, 0)])
    )
    assert_rows(means_df.drop("trade_date"), [(1, "AB", None, None, None, None)])
