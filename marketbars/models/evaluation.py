"""Error metrics for volume predictions. Each report is computed in a single pass over the data."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.models.forest import Forest
from marketbars.models.scoring import as_numpy, prediction
from marketbars.operators.probes import parse_log
from marketbars.schema import FEATURES, LABEL


def mean_absolute_error(predicted: Column) -> Column:
    return F.avg(F.abs(F.col(LABEL) - predicted))


def mean_squared_error(predicted: Column) -> Column:
    return F.avg((F.col(LABEL) - predicted) ** 2)


def error_metrics(predicted: Column) -> list[Column]:
    """Return the ``mae`` and ``mse`` aggregate expressions. Null predictions are ignored."""
    return [
        mean_absolute_error(predicted).alias("mae"),
        mean_squared_error(predicted).alias("mse"),
    ]


def compute_errors_by_predictor(
    df: DataFrame, predictors: Mapping[str, Column]
) -> DataFrame:
    """Return one row of error metrics per named ``predictor``."""
    scored_df = df.select(
        LABEL,
        *(
            column.alias(f"predicted_{n}")
            for n, column in enumerate(predictors.values())
        ),
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("row_count"),
            *error_metrics(F.col(f"predicted_{n}")),
        )
        for n, name in enumerate(predictors)
    ]
    return scored_df.agg(F.array(*metric_structs).alias("reports")).select(
        F.inline("reports")
    )


def compute_errors_by_segment(df: DataFrame, forest: Forest) -> DataFrame:
    """Compute error metrics by ``asset_class`` and ``trade_year``, with subtotals labelled ``all``.

    The cube runs on pre-aggregated sums to avoid expanding the input rows fourfold.
    """
    segment_cols = ("asset_class", "trade_year")
    error = F.col(LABEL) - F.col("predicted")
    measures = {
        "mean_volume": F.col(LABEL),
        "mean_prediction": F.col("predicted"),
        "mae": F.abs(error),
        "mse": error * error,
    }
    sums_df = (
        df.withColumn("predicted", prediction(forest))
        .groupBy("asset_class", F.year("trade_date").alias("trade_year"))
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
        )
        .withColumn("trade_year", F.format_string("%04d", "trade_year"))
    )
    mean_exprs = [(F.sum(name) / F.sum("rows")).alias(name) for name in measures]
    return (
        sums_df.cube(*segment_cols)
        .agg(F.sum("rows").alias("row_count"), *mean_exprs)
        .fillna("all", segment_cols)
    )


def compare_models_by_symbol(
    df: DataFrame, served_model: Forest, candidate_model: Forest
) -> DataFrame:
    """Return each model's MAE per symbol and the number of rows where the candidate has the lower error."""
    errors_df = df.select(
        "symbol",
        F.abs(F.col(LABEL) - prediction(served_model)).alias("served"),
        F.abs(F.col(LABEL) - prediction(candidate_model)).alias("candidate"),
    )
    return errors_df.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.avg("served").alias("served_mae"),
        F.avg("candidate").alias("candidate_mae"),
        F.count_if(F.col("candidate") < F.col("served")).alias("candidate_wins"),
    )


def compute_errors_by_tree_count(df: DataFrame, forest: Forest) -> DataFrame:
    """Compute error metrics of the first ``tree_count`` trees for every count. Each task emits one row per count."""
    tree_counts = np.arange(1, len(forest.trees) + 1, dtype=np.int32)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_count = 0
        abs_sums = np.zeros(len(tree_counts))
        sq_sums = np.zeros(len(tree_counts))
        for batch in batches:
            volume, price, actual = map(as_numpy, batch.columns)
            row_count += len(actual)
            prediction_sum = np.zeros(len(actual))
            for i, (tree, leaf_indices) in enumerate(forest.leaves(volume, price)):
                prediction_sum += tree.node_value[leaf_indices]
                error = np.abs(actual - prediction_sum / tree_counts[i])
                abs_sums[i] += error.sum()
                sq_sums[i] += np.square(error).sum()
        row_counts = np.full(len(tree_counts), row_count)
        yield pa.record_batch(
            {
                "tree_count": tree_counts,
                "rows": row_counts,
                "absolute": abs_sums,
                "squared": sq_sums,
            }
        )

    schema = "tree_count int, rows bigint, absolute double, squared double"
    counts_df = df.sparkSession.range(1, len(tree_counts) + 1, 1, 1).select(
        F.col("id").cast("int").alias("tree_count")
    )
    return (
        df.select(*FEATURES, LABEL)
        .mapInArrow(sum_errors, schema)
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy("tree_count")
        .agg(
            F.try_divide(F.sum("absolute"), F.sum("rows")).alias("mae"),
            F.try_divide(F.sum("squared"), F.sum("rows")).alias("mse"),
        )
    )


def compare_with_logged_predictions(
    log_df: DataFrame, forest: Forest, tolerance: float = 0.1
) -> DataFrame:
    """Compare the forest's predictions with the logged predictions for each test run.

    A prediction counts as ``moved`` if it changes by more than ``tolerance`` times its absolute logged value.
    """
    calls_df = parse_log(log_df).withColumn(
        "change", F.abs(prediction(forest) - F.col("answer"))
    )
    return calls_df.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count("answer").alias("comparable"),
        F.count_if(F.col("change") > tolerance * F.abs("answer")).alias("moved"),
        F.avg("change").alias("mean_change"),
        F.max("change").alias("max_change"),
    )
