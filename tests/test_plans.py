"""Check the physical plan properties that determine job performance at scale."""

import re

from pyspark.sql import functions as F

from marketbars.operators.features import with_features
from marketbars.operators.joins import BROADCAST_THRESHOLD_CONF, lookup_join
from marketbars.operators.series import BLOCK_ROWS_CONF
from marketbars.queries import features, inputs, serving
from marketbars.session import create_small_dataframe
from marketbars.sources.downloads import Download
from marketbars.sources.keyed_table import KeyedTable
from tests.made_up import make_price_csv, write_folder
from tests.plans import count_operators, get_physical_plan


def test_windows_share_one_shuffle_and_sort_without_python_udfs(spark, small_dir):
    for query in (
        features.multi_window_features,
        features.rolling_median_features,
        features.leak_free_features,
    ):
        result_df = query(spark, small_dir)
        assert (
            count_operators(result_df, "Exchange"),
            count_operators(result_df, "Sort"),
        ) == (1, 1)
        assert "Python" not in get_physical_plan(result_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        with_features(inputs.load_clean_bars(spark, small_dir)).select(
            "vol_moving_avg"
        ),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(open_price\)", plan)
    read_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan).group(1))
    assert read_columns == [
        "bar_id",
        "symbol",
        "source_file",
        "trade_date",
        "open_price",
        "volume",
    ]


def test_only_skewed_symbols_are_rescanned_for_block_boundaries(
    spark, awkward_dir, configure
):
    configure(BLOCK_ROWS_CONF, 200)
    plan = get_physical_plan(
        with_features(inputs.load_clean_bars(spark, awkward_dir)), "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(symbol,HOT\)", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    for query in (features.volume_spikes, serving.latest_volume_forecast):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*Partial",
            get_physical_plan(query(spark, small_dir)),
        )


def test_security_names_are_broadcast_only_below_threshold(spark, small_dir, configure):
    assert (
        count_operators(
            inputs.load_raw_bars_with_names(spark, small_dir), "BroadcastExchange"
        )
        == 1
    )
    configure(BROADCAST_THRESHOLD_CONF, 100)
    assert (
        count_operators(
            inputs.load_raw_bars_with_names(spark, small_dir), "BroadcastExchange"
        )
        == 0
    )


def test_hot_key_is_salted_when_lookup_exceeds_broadcast_threshold(spark, configure):
    configure(BROADCAST_THRESHOLD_CONF, 100)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 20)
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") < 30_000, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 90_000, 2).select(
        F.col("id").alias("key"), F.lit("found").alias("name")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left", ["id"])
    result_pdf = (
        joined_df.select(F.spark_partition_id().alias("task"), "name")
        .toArrow()
        .to_pandas()
    )
    assert (len(result_pdf), result_pdf["name"].count()) == (90_000, 60_000)
    assert result_pdf["task"].value_counts().max() < 12_000


def test_parsing_and_serving_do_not_shuffle(spark, small_dir):
    prices_df = Download(
        spark, inputs.prepare_download_folder(spark, small_dir)
    ).price_rows()
    for result_df in (
        prices_df,
        serving.serve_requests(spark, small_dir),
        serving.replay_access_log(spark, small_dir),
    ):
        assert count_operators(result_df, "Exchange") == 0


def test_keyed_table_read_after_small_upsert_does_not_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(1000))
    table.upsert(create_small_dataframe(spark, [(5,)], "id bigint"))
    assert count_operators(table.read(), "Exchange") == 0


def test_reading_listings_does_not_open_price_files(spark, tmp_path, configure):
    root = write_folder(
        tmp_path,
        {
            "symbols.csv": "Symbol,Security Name\nA,B\n",
            "etfs/A.csv": make_price_csv(range(9)),
        },
    )
    configure("spark.sql.sources.binaryFile.maxLength", 30)
    assert Download(spark, root).listings().collect() == [("A", "B")]
