"""Training jobs: split the data, fit a forest, evaluate it on the test set and save it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.evaluation import error_metrics, mean_absolute_error
from marketbars.models.exact_trees import (
    to_forest,
    describe_trees,
    fit_bootstrapped_trees,
)
from marketbars.models.forest import Forest
from marketbars.models.scoring import prediction
from marketbars.models.store import export_trees, load_forest, save_model, save_trees
from marketbars.models.training import (
    LIGHT_FOREST,
    SERVED_FOREST,
    ForestSettings,
    TrainingError,
    fit_forest,
    repartition_deterministically,
)
from marketbars.operators.features import filter_training_rows
from marketbars.operators.splits import is_test, split_by_chance, split_exactly
from marketbars.plans.stages import stage
from marketbars.schema import FEATURES, LABEL
from marketbars.sources.published import ROW_POSITION, read_published, with_row_position
from marketbars.storage import materialize, write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "train_rows bigint, test_rows bigint, mae double, mse double, baseline_mae double"
)


@dataclass(frozen=True)
class EvaluationReport:
    """Test set error metrics. ``baseline_mae`` is the MAE of always predicting the training set mean."""

    train_rows: int
    test_rows: int
    mae: float | None
    mse: float | None
    baseline_mae: float | None


@dataclass(frozen=True)
class TrainingRun:
    """A trained forest, its input rows tagged with their ``subset``, and its evaluation report.

    The exact trainer also populates ``nodes`` with the sample count of each tree node.
    """

    forest: Forest
    rows: DataFrame
    report: EvaluationReport
    nodes: DataFrame | None = None

    def predictions(self) -> DataFrame:
        return self.rows.withColumn("prediction", prediction(self.forest))


def materialize_examples(
    training_df: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Materialize training rows as a narrow scratch table to avoid recomputing the windows on each pass."""
    return materialize(training_df.select(*extra_columns, *FEATURES, LABEL), "examples")


def evaluate(split_df: DataFrame, forest: Forest) -> EvaluationReport:
    """Evaluate a forest on the test set of a split and log its error metrics."""
    train_stats = split_df.where(~is_test()).select(
        F.struct(F.count("*").alias("rows"), F.avg(LABEL).alias("mean"))
    )
    train_rows, train_mean = train_stats.first()[0]
    scored = split_df.where(is_test()).withColumn("predicted", prediction(forest))
    metrics = scored.agg(
        F.count("*"),
        *error_metrics(F.col("predicted")),
        mean_absolute_error(F.lit(train_mean)),
    )
    report = EvaluationReport(train_rows, *metrics.first())
    log.info(
        "test errors on %d rows: mae %s, mse %s",
        report.test_rows,
        report.mae,
        report.mse,
    )
    return report


def train_forest(
    split_df: DataFrame,
    model_path: str,
    settings: ForestSettings = SERVED_FOREST,
    id_columns: Sequence[str] = (),
) -> TrainingRun:
    """Fit a forest on the training set of a persisted split, save it, and evaluate the saved model."""
    spark = split_df.sparkSession
    train_df = split_df.where(~is_test())
    nodes = None
    with stage("training"):
        if settings.exact:
            examples = materialize(
                repartition_deterministically(train_df), "train-rows"
            )
            trees = fit_bootstrapped_trees(
                examples,
                examples.columns,
                settings.trees,
                settings.max_depth,
                settings.seed,
            )
            save_trees(to_forest(trees).to_table(spark), model_path, "exact")
            nodes = describe_trees(spark, trees)
        else:
            save_model(fit_forest(train_df, settings, id_columns), model_path)
        forest = load_forest(spark, model_path)
        return TrainingRun(forest, split_df, evaluate(split_df, forest), nodes)


def train_on_feature_table(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    settings: ForestSettings = SERVED_FOREST,
) -> TrainingRun:
    """Train a forest on an exact 80/20 split of a published feature table.

    The table has no key, so rows are sampled by content hash to make the split reproducible.
    """
    features = read_published(spark, features_path)
    hashed = with_row_position(features).withColumns(
        {
            "content": F.xxhash64(*features.columns),
            "position": F.xxhash64(*ROW_POSITION),
        }
    )
    examples = materialize_examples(
        filter_training_rows(hashed), ["content", "position"]
    )
    split_df = split_exactly(
        examples, ["content"], seed=settings.seed, tie_breaker=["position"]
    )
    return train_forest(split_df, model_path, settings)


def train_light_forest(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    settings: ForestSettings = LIGHT_FOREST,
) -> TrainingRun:
    """Train the shallower forest on a published feature table, holding out each row with probability 0.2.

    Rows are sampled by ``bar_id``. If that column is absent, content and row position are used, so that
    duplicate rows are sampled independently.
    """
    features = with_row_position(read_published(spark, features_path))
    id_columns = ["bar_id"] if "bar_id" in features.columns else []
    split_df = split_by_chance(
        filter_training_rows(features),
        id_columns or features.columns,
        seed=settings.seed,
    )
    return train_forest(split_df.drop(*ROW_POSITION), model_path, settings, id_columns)


def publish_split(split_df: DataFrame, output: str) -> DataFrame:
    """Write a split as the ``train`` and ``test`` tables, and return their union, including ``subset``."""
    train_df, test_df = (
        write_table(split_df.where(F.col("subset") == subset), f"{output}/{subset}")
        for subset in ("train", "test")
    )
    return train_df.unionByName(test_df)


def export_and_verify_model(
    model: PipelineModel, df: DataFrame, output: str, tolerance: float = 1e-9
) -> DataFrame:
    """Save a model, export its trees as a table, and verify that their predictions match on ``df``."""
    with stage("export"):
        save_model(model, f"{output}/model")
        trees = save_trees(
            export_trees(df.sparkSession, f"{output}/model"),
            f"{output}/trees",
            "exported",
        )
        scored = model.transform(
            df.withColumn("exported", prediction(Forest.from_table(trees)))
        )
        is_mismatch = F.abs(
            F.col("exported") - F.col("prediction")
        ) > tolerance * F.abs("prediction")
        if mismatch_count := scored.where(is_mismatch).count():
            raise TrainingError(
                f"the exported trees and the fitted model disagree on {mismatch_count} rows"
            )
        return trees
