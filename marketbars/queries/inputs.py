"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.models.forest import Forest
from marketbars.models.store import ModelRegistry, filter_trees_by_model
from marketbars.operators.cleaning import join_security_names, clean_bars
from marketbars.operators.features import build_training_series
from marketbars.operators.splits import split_exactly
from marketbars.plans.training import materialize_examples
from marketbars.sources.bundles import restore_archives, restore_download
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path

BAR_ID_COLUMNS = ("bar_id",)


def load_raw_bars_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw daily bars joined with their security names."""
    return join_security_names(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "symbol_meta"),
    )


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily bars that have an open price and a valid date."""
    return clean_bars(read_table(spark, data_dir, "daily_bars"))


def load_training_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars where all six numeric columns and both features are non-null."""
    return build_training_series(read_table(spark, data_dir, "daily_bars")).rows


def load_examples(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Materialize the training bars as a table of ``bar_id``, ``extra_columns``, features and volume."""
    return materialize_examples(
        load_training_bars(spark, data_dir), [*BAR_ID_COLUMNS, *extra_columns]
    )


def load_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the examples with a ``subset`` column from the exact 80/20 train/test split."""
    return split_exactly(load_examples(spark, data_dir), BAR_ID_COLUMNS)


def load_model_trees(
    spark: SparkSession, data_dir: str, model_name: str = "served"
) -> DataFrame:
    return filter_trees_by_model(
        read_table(spark, data_dir, "forest_trees"), model_name
    )


def forest(spark: SparkSession, data_dir: str, model_name: str = "served") -> Forest:
    return Forest.from_table(load_model_trees(spark, data_dir, model_name))


def registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Create a model registry with the served forest promoted as the current model."""
    model_registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    model_registry.add("served", load_model_trees(spark, data_dir))
    model_registry.promote("served")
    return model_registry


def prepare_download_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the stored price files to a scratch directory tree and return its path."""
    return restore_download(
        read_table(spark, data_dir, "price_files"), new_scratch_path(spark, "download")
    )


def prepare_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the stored archives as zip files in a scratch directory and return its path."""
    return restore_archives(
        read_table(spark, data_dir, "price_archives"),
        new_scratch_path(spark, "archives"),
    )
