"""Convert trees trained outside MLlib to an MLlib model via its persistence format."""

import json
import time

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.session import create_small_dataframe
from marketbars.storage import Location, new_scratch_path, write_table


def to_mllib_forest(
    nodes: DataFrame, estimator: RandomForestRegressor, num_features: int
) -> RandomForestRegressionModel:
    """Convert the ``nodes`` from ``grow_binned_trees`` to an MLlib model with the params of ``estimator``."""
    spark = nodes.sparkSession
    path = new_scratch_path(spark, "grown-forest")
    num_trees = estimator.getNumTrees()
    forest_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_params = {
        name: forest_params[name]
        for name in ("labelCol", "impurity", "maxDepth", "maxBins", "seed")
    }

    def build_metadata(model_type: str, uid: str, params: dict, **extra: int) -> str:
        model_info = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "uid": uid,
        }
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        return json.dumps(
            model_info
            | provenance
            | {"paramMap": params, "defaultParamMap": {}}
            | extra
        )

    tree_rows = [
        (i, build_metadata("DecisionTree", f"{estimator.uid}_{i}", tree_params), 1.0)
        for i in range(num_trees)
    ]
    tree_metadata_df = create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    write_table(tree_metadata_df.coalesce(1), f"{path}/treesMetadata")
    write_table(
        nodes.select(F.col("tree").alias("treeID"), _node_data().alias("nodeData")),
        f"{path}/data",
    )
    metadata = build_metadata(
        "RandomForest",
        estimator.uid,
        forest_params,
        numFeatures=num_features,
        numTrees=num_trees,
    )
    Location(spark, f"{path}/metadata/part-00000").create(metadata)
    return RandomForestRegressionModel.load(path)


def _node_data() -> Column:
    mean = F.col("total") / F.col("weight")
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.array_compact(F.array("threshold")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    return F.struct(
        F.col("node").alias("id"),
        mean.alias("prediction"),
        F.greatest(F.col("squares") / F.col("weight") - mean * mean, F.lit(0.0)).alias(
            "impurity"
        ),
        F.array("weight", "total", "squares").alias("impurityStats"),
        F.col("weight").cast("bigint").alias("rawCount"),
        F.coalesce("gain", F.lit(-1.0)).alias("gain"),
        F.col("left_child").alias("leftChild"),
        F.col("right_child").alias("rightChild"),
        split.alias("split"),
    )
