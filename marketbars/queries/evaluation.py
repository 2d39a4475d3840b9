"""Queries that evaluate and explain the saved models on the daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models import evaluation, explanation
from marketbars.models.error_bands import calibrate_prediction_intervals
from marketbars.models.scoring import prediction
from marketbars.models.store import collect_forests
from marketbars.queries import inputs
from marketbars.sources.tables import read_table


def stored_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each saved model and for a moving average baseline."""
    forests = collect_forests(read_table(spark, data_dir, "forest_trees"))
    predictors = {name: prediction(forest) for name, forest in forests.items()}
    predictors["moving_average"] = F.col("vol_moving_avg")
    return evaluation.compute_errors_by_predictor(
        inputs.load_training_bars(spark, data_dir), predictors
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error metrics by asset class and year, with subtotals."""
    return evaluation.compute_errors_by_segment(
        inputs.load_training_bars(spark, data_dir), inputs.forest(spark, data_dir)
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served and candidate models for each symbol."""
    served = inputs.forest(spark, data_dir)
    candidate = inputs.forest(spark, data_dir, "candidate")
    return evaluation.compare_models_by_symbol(
        inputs.load_training_bars(spark, data_dir), served, candidate
    )


def error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error metrics as a function of the number of trees."""
    return evaluation.compute_errors_by_tree_count(
        inputs.load_training_bars(spark, data_dir), inputs.forest(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's partial dependence on each feature, averaged over the other's observed values."""
    return explanation.compute_partial_dependence(
        inputs.load_training_bars(spark, data_dir), inputs.forest(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the served model's error when each feature is permuted."""
    bars = inputs.load_training_bars(spark, data_dir)
    return explanation.compute_permutation_errors(
        bars, inputs.forest(spark, data_dir), inputs.BAR_ID_COLUMNS
    )


def calibrate_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the served model's 90% prediction intervals by prediction magnitude.

    The intervals are fitted on data before the latest year and evaluated on that year.
    """
    return calibrate_prediction_intervals(
        inputs.load_training_bars(spark, data_dir), inputs.forest(spark, data_dir)
    )
