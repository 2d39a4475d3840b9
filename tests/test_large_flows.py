"""Test the tracked flow with many input files and with training sets above the MLlib row limit."""

from unittest.mock import Mock

import pytest
from pyspark.ml.regression import RandomForestRegressor

from marketbars.models.training import MLLIB_MAX_ROWS_CONF
from marketbars.operators.cleaning import clean_bars
from marketbars.operators.features import with_features
from marketbars.plans.etl import InvalidDatesError
from marketbars.plans.flow import Flow
from marketbars.sources.folders import TaskFolder, copy_folder
from tests.made_up import bar, make_bars_df, make_price_csv, write_folder
from tests.plans import get_physical_plan


def test_flow_resumes_after_invalid_date_and_trains_from_aggregates(
    spark, tmp_path, configure, monkeypatch
):
    configure(MLLIB_MAX_ROWS_CONF, 0)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("the rows were handed to MLlib"),
    )
    # The invalid date is synthetic test data.
    files = {
        "etfs/A.csv": make_price_csv(range(80)),
        "etfs/B.csv": "Date,Open\n2023-02-30,1\n",
    }
    flow_args = (
        spark,
        write_folder(tmp_path / "source", files),
        str(tmp_path / "output"),
        "load",
    )
    with pytest.raises(InvalidDatesError):
        Flow(*flow_args, stop_on_invalid_dates=True).run()
    flow = Flow(*flow_args)
    assert flow.run().where("stage = 'train'").first().row_count == 40
    assert flow.inventory() == (1, 81, 80, True)


def test_flow_reports_stored_row_counts_for_long_duplicated_and_empty_tables(
    spark, tmp_path, small_blocks
):
    # The corrupt rows are synthetic test data.
    corrupt_files = {"etfs/B.csv": "Date,Open\n2023-02-30,1\n,\n2023-01-05,\n"}
    files = corrupt_files | dict.fromkeys(
        ["etfs/A.csv", "stocks/A.csv"], make_price_csv(range(60))
    )
    output = str(tmp_path / "output")
    first_flow = Flow(spark, write_folder(tmp_path / "first", files), output, "first")
    assert [row.row_count for row in first_flow.run(stop_after="roll").collect()] == [
        3,
        123,
        120,
        1,
        91,
    ]
    assert first_flow.inventory() == (1, 123, 120, False)

    second_flow = Flow(
        spark, write_folder(tmp_path / "second", corrupt_files), output, "second"
    )
    assert [row.row_count for row in second_flow.run(stop_after="roll").collect()] == [
        1,
        3,
        0,
        0,
        0,
    ]
    assert first_flow.inventory() == (1, 3, 0, False)


def test_task_folder_creates_parent_directory_once(tmp_path):
    folder = TaskFolder(tmp_path.as_uri())
    folder._files = Mock(wraps=folder._files)
    for i in range(5):
        with folder.create(f"etfs/S{i}.csv") as stream:
            stream.write(b"x")
    assert (
        folder._files.create_dir.call_count,
        len(list(tmp_path.glob("etfs/S*.csv"))),
    ) == (1, 5)


def test_copy_folder_preserves_contents_for_any_file_size(spark, tmp_path):
    files = {
        "etfs/empty.csv": "",
        "etfs/small.csv": "x",
        "stocks/large.csv": "1234567" * 1_500_000,
    }
    assert (
        copy_folder(
            spark, write_folder(tmp_path / "source", files), str(tmp_path / "copy")
        )
        == 3
    )
    assert all(
        (tmp_path / "copy" / path).read_text() == text for path, text in files.items()
    )


def test_features_avoid_count_aggregates_and_are_null_for_incomplete_windows(spark):
    bars = [bar(day=day, volume=None if day == 35 else float(day)) for day in range(70)]
    features_df = with_features(clean_bars(make_bars_df(spark, bars)))
    assert "count(" not in get_physical_plan(features_df, "formatted")
    expected = [
        day - 14.5 if 29 <= day < 35 or day >= 65 else None for day in range(70)
    ]
    assert [
        row.vol_moving_avg for row in features_df.sort("trade_date").collect()
    ] == expected
