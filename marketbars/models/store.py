"""Model persistence and a registry that tracks the currently served model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.forest import Forest
from marketbars.sources.tables import SCHEMAS
from marketbars.storage import Journal, Location, check_safe_to_overwrite, write_table

MAX_MODELS = 16

# Covers both the MLlib and portable formats, so either can overwrite the other.
_MODEL_FILES = ("metadata", "stages", "part-")

# The subset of MLlib's saved tree schema needed for export. Node IDs start at 0 for the root.
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model with its feature order, overwriting any existing model."""
    check_safe_to_overwrite(SparkSession.active(), path, _MODEL_FILES)
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def export_trees(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved MLlib random forest into the portable format (``tree_id``, ``nodes``)."""
    forest_stages = [
        name
        for name in Location(spark, f"{model_path}/stages").names()
        if "RandomForestRegress" in name
    ]
    if not forest_stages:
        raise ValueError(f"{model_path} holds no saved random forest")
    nodes_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
        f"{model_path}/stages/{forest_stages[0]}/data"
    )
    node = F.col("nodeData")
    split_fields = {
        "feature": node.split.featureIndex,
        "threshold": F.get(node.split.leftCategoriesOrThreshold, 0),
        "left_child": node.leftChild,
        "right_child": node.rightChild,
    }
    portable_node = F.struct(
        *(
            F.when(node.leftChild >= 0, value).alias(name)
            for name, value in split_fields.items()
        ),
        node.prediction.alias("node_value"),
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct(node.id, portable_node.alias("node")))
    )
    return nodes_df.groupBy(F.col("treeID").cast("bigint").alias("tree_id")).agg(
        sorted_nodes["node"].alias("nodes")
    )


def save_trees(trees: DataFrame, path: str, model_name: str) -> DataFrame:
    """Write portable trees with the ``forest_trees`` schema and return a DataFrame that reads them back."""
    return write_table(
        trees.select("tree_id", F.lit(model_name).alias("model_name"), "nodes"),
        path,
        _MODEL_FILES,
    )


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a forest for scoring from the output of either ``save_model`` or ``save_trees``."""
    if Location(spark, f"{path}/stages").exists():
        return Forest.from_table(export_trees(spark, path))
    return Forest.from_table(spark.read.schema(SCHEMAS["forest_trees"]).parquet(path))


def filter_trees_by_model(trees: DataFrame, model_name: str) -> DataFrame:
    """Return the trees that belong to ``model_name``."""
    return trees.where(F.col("model_name") == model_name)


def collect_forests(trees: DataFrame) -> dict[str, Forest]:
    """Collect every forest in ``trees`` to the driver, keyed by model name."""
    names = sorted(
        name for (name,) in trees.select("model_name").distinct().take(MAX_MODELS + 1)
    )
    if len(names) > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS} models cannot be loaded at once; select some by name"
        )
    return {
        name: Forest.from_table(filter_trees_by_model(trees, name)) for name in names
    }


class ModelRegistry:
    """A directory-backed registry of named forests that tracks the current model.

    Saved models are never overwritten, so earlier ones remain available. Promotion is atomic because it
    appends a single journal entry naming the model. To roll back, promote an earlier model.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._models = Location(spark, f"{root}/models")
        self._promotions = Journal(spark, f"{root}/promotions")

    def names(self) -> list[str]:
        return self._models.names()

    def new_location(self, name: str) -> str:
        """Return the save path for a new model, raising an error if ``name`` already exists."""
        location = self._models / name
        if location.exists():
            raise FileExistsError(f"there already is a model named {name!r}")
        return location.path

    def add(self, name: str, trees: DataFrame) -> None:
        save_trees(trees, self.new_location(name), name)

    def load(self, name: str) -> Forest:
        return load_forest(self._spark, (self._models / name).path)

    def promote(self, name: str) -> None:
        if name not in self.names():
            raise LookupError(f"there is no model named {name!r}")
        self._promotions.append({"model_name": name})

    def current_name(self) -> str:
        promotion = self._promotions.latest()
        if promotion is None:
            raise LookupError("no model has been promoted yet")
        return promotion["model_name"]
