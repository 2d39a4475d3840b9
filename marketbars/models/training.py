"""Train MLlib volume models on the full training set, using each row's original values."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.values import is_finite
from marketbars.models.binned_trees import MAX_GRID_BINS, Grid, grow_binned_trees
from marketbars.models.mllib_format import to_mllib_forest
from marketbars.operators.splits import seeded_hash
from marketbars.schema import FEATURES, LABEL, SEED
from marketbars.storage import cached

# Row limit for native MLlib forest training, which processes every row for every tree at every level.
MLLIB_MAX_ROWS_CONF = "spark.marketbars.forest.mllibRows"
DEFAULT_MLLIB_MAX_ROWS = 500_000

_MIN_BINNING_SAMPLE = 10_000
_MAX_PARTITION_ROWS = 500_000
_COPIES_PER_RUN = 1024
_MIN_OFFERED_ROWS = 20


class TrainingError(RuntimeError):
    """Raised when a model cannot be fitted."""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. MLlib splits on ``max_bins`` quantile bins; ``exact`` tries all thresholds of both features."""

    trees: int = 100
    max_depth: int = 6
    features_per_split: int = len(FEATURES)
    max_bins: int = 256
    seed: int = SEED
    exact: bool = False


SERVED_FOREST = ForestSettings()
EXACT_FOREST = ForestSettings(exact=True)

# MLlib's defaults.
LIGHT_FOREST = ForestSettings(max_depth=5, features_per_split=1, max_bins=32)


def feature_assembler() -> VectorAssembler:
    """Create the assembler for the ``features`` vector. Saving it with a model records the feature order."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def fit_forest(
    df: DataFrame, settings: ForestSettings = SERVED_FOREST, id_cols: Sequence[str] = ()
) -> PipelineModel:
    """Fit a bootstrapped random forest for volume. ``df`` is scanned repeatedly, so it should be materialized.

    Tiny inputs are replicated, since a tree with an empty bootstrap sample would predict zero.
    Large inputs are trained from 2D histograms, using the same algorithm with different random draws.
    In that case, passing unique ``id_cols`` avoids the shuffle needed to distinguish duplicate rows.
    """
    if settings.exact:
        raise ValueError(
            "MLlib cannot try every threshold; use train_forest or grow_forest"
        )
    estimator = RandomForestRegressor(
        labelCol=LABEL,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.features_per_split),
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    row_count = _count_and_validate_rows(df)
    max_rows = int(
        df.sparkSession.conf.get(MLLIB_MAX_ROWS_CONF, str(DEFAULT_MLLIB_MAX_ROWS))
    )
    if (
        row_count > max(max_rows, _MIN_OFFERED_ROWS)
        and settings.max_bins <= MAX_GRID_BINS
    ):
        return _fit_from_histograms(estimator, df, row_count, settings, id_cols)
    with cached(_repartition_deterministically(df, row_count)) as ordered_df:
        num_copies = math.ceil(_MIN_OFFERED_ROWS / ordered_df.count())
        return _fit(
            estimator,
            ordered_df.withColumn(
                "offer", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
            ),
        )


def _fit_from_histograms(
    estimator: RandomForestRegressor,
    df: DataFrame,
    row_count: int,
    settings: ForestSettings,
    id_cols: Sequence[str],
) -> PipelineModel:
    """Fit on histograms of all rows. As in MLlib, bin edges come from a sample of about ``max_bins`` squared rows."""
    label = F.when(is_finite(F.col(LABEL)), F.col(LABEL)).otherwise(
        F.raise_error("training needs finite volumes")
    )
    sample_size = max(settings.max_bins**2, _MIN_BINNING_SAMPLE)

    def with_hash(input_df: DataFrame, *extra_cols: str) -> DataFrame:
        return input_df.withColumn(
            "draw", seeded_hash([*FEATURES, LABEL, *extra_cols], settings.seed)
        )

    def fit(
        input_df: DataFrame, expand_rows: Callable[[DataFrame], DataFrame]
    ) -> PipelineModel:
        sample_df = expand_rows(input_df).where(
            F.pmod(F.xxhash64("draw"), F.lit(row_count)) < sample_size
        )
        grid = Grid(
            sample_df.select(
                *(F.col(name).cast("double") for name in FEATURES)
            ).toArrow(),
            settings.max_bins,
        )
        binned_df = expand_rows(
            grid.by_cell(input_df, _choose_num_partitions(row_count))
        ).withColumn(LABEL, label)
        nodes = grow_binned_trees(
            binned_df,
            grid.edges,
            settings.trees,
            settings.max_depth,
            settings.features_per_split,
            settings.seed,
        )
        return PipelineModel(
            [feature_assembler(), to_mllib_forest(nodes, estimator, len(FEATURES))]
        )

    if id_cols:
        return fit(
            with_hash(df, *id_cols).select(*FEATURES, LABEL, "draw"),
            lambda input_df: input_df,
        )
    with cached(_runs_of_copies(df)) as runs:
        return fit(
            with_hash(runs, "first_copy"),
            lambda input_df: with_hash(_explode_runs(input_df), "copy_no"),
        )


def fit_boosted_trees(
    df: DataFrame,
    num_trees: int = 20,
    max_depth: int = 5,
    learning_rate: float = 0.1,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted regression trees with squared error loss."""
    estimator = GBTRegressor(
        labelCol=LABEL,
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        maxBins=SERVED_FOREST.max_bins,
        seed=seed,
    )
    with cached(repartition_deterministically(df)) as ordered_df:
        return _fit(estimator, ordered_df)


def _fit(estimator: Estimator, df: DataFrame) -> PipelineModel:
    return Pipeline(stages=[feature_assembler(), estimator]).fit(df)


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Return each row's features and label, with partitioning and order determined only by those values.

    MLlib's bootstrap depends on partition and row position, so this makes the model reproducible across file
    layouts and clusters. Duplicates get a distinct ``copy_no``, and large groups of them span multiple partitions.
    """
    return _repartition_deterministically(df, _count_and_validate_rows(df))


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    keys = ["first_copy", *FEATURES, LABEL]
    return _explode_runs(
        _runs_of_copies(df)
        .repartition(_choose_num_partitions(row_count), *keys)
        .sortWithinPartitions(*keys)
    )


def _count_and_validate_rows(df: DataFrame) -> int:
    row_count, *ranges = df.agg(
        F.count("*"), *(F.struct(F.min(name), F.max(name)) for name in FEATURES)
    ).first()
    if not row_count or not np.isfinite(ranges).all():
        raise TrainingError(
            "training needs at least one row, and finite features in all rows"
        )
    return row_count


def _choose_num_partitions(row_count: int) -> int:
    """Scale partition count and size with the square root of ``row_count``, up to ``_MAX_PARTITION_ROWS`` rows each."""
    return math.ceil(row_count / min(64 * math.sqrt(row_count), _MAX_PARTITION_ROWS))


def _runs_of_copies(df: DataFrame) -> DataFrame:
    """Group duplicates into bounded runs, one row per run, with start index ``first_copy`` and the total ``count``."""
    run_starts = F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_RUN))
    return (
        df.groupBy(*FEATURES, LABEL)
        .count()
        .withColumn("first_copy", F.explode(run_starts))
    )


def _explode_runs(runs: DataFrame) -> DataFrame:
    run_start = F.col("first_copy")
    copy_numbers = F.sequence(
        run_start, F.least(run_start + _COPIES_PER_RUN - 1, "count")
    )
    return runs.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "count", "first_copy"
    )
