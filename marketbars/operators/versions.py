"""Bar versioning: reconcile historical bars with their restatements and track revision history."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.operators.cleaning import clean_bars
from marketbars.operators.features import MODEL_FEATURES
from marketbars.operators.ranking import last_n_per_group
from marketbars.operators.rolling import add_rolling, rolling_count
from marketbars.operators.series import MIN_BLOCK_ROWS, Series
from marketbars.schema import NUMERIC_COLUMNS, NUMERIC_COLUMNS_DDL, WINDOW_BARS

BAR_KEY = ("symbol", "source_file", "trade_date")

# Historical bars have a null ``received_at``, so they sort before all updates.
VERSION_ORDER = ("received_at", "version_id")
VERSION_SCHEMA = (
    "symbol string, source_file string, trade_date date, "
    f"received_at timestamp_ntz, version_id bigint, {NUMERIC_COLUMNS_DDL}"
)

# Sort order of a symbol's bars after deduplicating to one version per bar.
CURRENT_ORDER = ("trade_date", "source_file")


def read_versions(history: DataFrame) -> DataFrame:
    """Return all valid historical rows as versions, including duplicate dates."""
    null_received_at = F.lit(None).cast("timestamp_ntz").alias("received_at")
    return clean_bars(history).select(
        *BAR_KEY,
        null_received_at,
        F.col("bar_id").alias("version_id"),
        *NUMERIC_COLUMNS,
    )


def get_history_versions(history: DataFrame) -> DataFrame:
    """Deduplicate valid historical bars, keeping the last version read for each."""
    latest_aggs = [
        F.max_by(name, "version_id").alias(name)
        for name in (*VERSION_ORDER, *NUMERIC_COLUMNS)
    ]
    return read_versions(history).groupBy(*BAR_KEY).agg(*latest_aggs)


def get_update_versions(updates: DataFrame) -> DataFrame:
    """Return all valid rows of the update feed as versions, including duplicates."""
    return clean_bars(updates).select(
        *BAR_KEY,
        "received_at",
        F.col("update_id").alias("version_id"),
        *NUMERIC_COLUMNS,
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar, regardless of arrival order or duplicates."""
    return last_n_per_group(versions, BAR_KEY, VERSION_ORDER)


def prefilter_recent_versions(
    versions: DataFrame, count: int = WINDOW_BARS
) -> DataFrame:
    """Drop most versions outside their symbol's last ``count`` bars before any shuffle.

    Bars are ranked within version ID buckets, so a bar with many versions cannot overload a single task.
    """
    id_bucket = F.floor(F.col("version_id") / MIN_BLOCK_ROWS)
    recency_window = Window.partitionBy("symbol", id_bucket).orderBy(
        *map(F.desc, CURRENT_ORDER)
    )
    return (
        versions.withColumn("age", F.dense_rank().over(recency_window))
        .where(F.col("age") <= count)
        .drop("age")
    )


def find_superseding_versions(
    existing_df: DataFrame, updates: DataFrame, inherit: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest update for each bar that is missing from ``existing_df`` or has an older version there.

    The ``replaced`` struct holds the existing row's version and ``inherit`` columns.
    """
    update_versions = get_update_versions(updates)
    join_keys = list(BAR_KEY)
    replaced = F.struct(F.struct(*VERSION_ORDER).alias("version"), *inherit).alias(
        "replaced"
    )
    # Unlike the outer join below, the semi join can broadcast a small update batch and avoid shuffling the table.
    matched_df = existing_df.join(
        update_versions.select(*join_keys).distinct(), join_keys, "left_semi"
    ).select(*join_keys, replaced)
    return (
        get_latest_versions(update_versions)
        .join(matched_df, join_keys, "left")
        .where(
            F.col("replaced").isNull()
            | (F.struct(*VERSION_ORDER) > F.col("replaced.version"))
        )
    )


def build_revision_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every bar, with each version's ``version_no`` and validity interval."""

    def add_next_version_columns(versions: DataFrame, window: WindowSpec) -> DataFrame:
        valid_to, next_id = (F.lead(name).over(window) for name in VERSION_ORDER)
        return versions.withColumns(
            {
                "valid_to": valid_to,
                "was_read_again": valid_to.isNull() & next_id.isNotNull(),
            }
        )

    history_versions = read_versions(history)
    update_versions = get_update_versions(updates)
    return (
        Series.of(
            history_versions.union(update_versions.distinct()),
            BAR_KEY,
            VERSION_ORDER,
            sized_like=history_versions.union(update_versions),
        )
        .with_window(add_next_version_columns, following=1)
        .where(~F.col("was_read_again"))
        .with_running_sum("version_no", F.lit(1))
        .rows.select(
            *BAR_KEY,
            F.col("version_no").cast("int"),
            F.col("received_at").alias("valid_from"),
            "valid_to",
            *NUMERIC_COLUMNS,
        )
    )


def get_versions_as_of(revisions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the bars at ``as_of`` (UTC), for rebuilding that time's training set."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    was_received = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    return revisions.where(
        was_received & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
    )


def get_features_as_of(revisions: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild the feature table at ``as_of`` (UTC) from the materialized output of ``build_revision_history``."""
    return with_current_features(
        get_versions_as_of(revisions, as_of).drop("version_no", "valid_to")
    ).drop("refreshed")


def with_current_features(
    current_versions: DataFrame,
    is_new: Column | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add both model features and a ``refreshed`` flag, true if any bar in the window matches ``is_new``."""
    return _compute_series_features(
        Series.of(current_versions, ["symbol"], CURRENT_ORDER, sized_like), is_new
    )


def compute_latest_version_features(
    versions: DataFrame,
    latest_versions: DataFrame,
    sized_like: DataFrame,
    is_new: Column | None = None,
    shuffle: Callable[[DataFrame, int], DataFrame] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``with_current_features`` for ``latest_versions``, the latest version of each bar in ``versions``.

    A short series fits in one task with all its versions, so deduplication and features share one shuffle and sort.
    A long series may be many versions of a single bar, so it is read from ``latest_versions`` and split into blocks.

    ``shuffle`` repartitions the short series into a given number of partitions, by columns it derives from the symbol.
    ``sized_like`` is scanned at most once, and only for the long series if ``sizes`` is provided.
    """

    def flag_latest(df: DataFrame, window: WindowSpec) -> DataFrame:
        same_day, same_file = (
            F.lead(name).over(window).eqNullSafe(F.col(name)) for name in CURRENT_ORDER
        )
        return df.withColumn("is_newest", ~(same_day & same_file))

    series = Series.of(
        latest_versions,
        ["symbol"],
        CURRENT_ORDER,
        sized_like,
        sizes=sizes,
        sample_once=sizes is None,
    )
    short_series_df = (
        versions.where(~series.is_long.eqNullSafe(True)) if series.is_cut else versions
    )
    partitioned_df = (
        shuffle(short_series_df, series.tasks) if shuffle else short_series_df
    )
    partition_cols = [
        name for name in partitioned_df.columns if name not in versions.columns
    ]
    flagged_series = Series.uncut(
        partitioned_df, ["symbol", *partition_cols], [*CURRENT_ORDER, *VERSION_ORDER]
    ).with_window(flag_latest)
    features_df = _compute_series_features(
        flagged_series.where(F.col("is_newest")), is_new
    ).drop("is_newest", *partition_cols)
    return (
        _compute_series_features(series.where(series.is_long), is_new).unionByName(
            features_df
        )
        if series.is_cut
        else features_df
    )


def _compute_series_features(series: Series, is_new: Column | None) -> DataFrame:
    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        new_bar_count = (
            F.lit(0)
            if is_new is None
            else rolling_count(WINDOW_BARS, F.when(is_new, True), window)
        )
        return add_rolling(
            df.withColumn("refreshed", new_bar_count > 0), window, MODEL_FEATURES
        )

    return series.with_window(add_features, preceding=WINDOW_BARS - 1).rows


def build_merged_features(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge history and updates, then fully recompute features for the latest version of each bar."""
    versions = read_versions(history).union(get_update_versions(updates))
    return with_current_features(
        get_latest_versions(versions), sized_like=versions
    ).drop("refreshed")
