"""Read and write prediction logs as CSV with a lossless round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketbars.storage import check_safe_to_overwrite

_HEADERS = {"duration_s": "duration (in seconds)"}

# Standard CSV: quotes are escaped by doubling and no other character is special. An explicit line
# separator preserves line breaks inside cells.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_prediction_log(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV files at ``path`` with ``log`` and return a DataFrame that reads them back."""
    check_safe_to_overwrite(log.sparkSession, path)
    renamed_df = log.withColumnsRenamed(_HEADERS)
    writer = renamed_df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return read_prediction_log(log.sparkSession, path, renamed_df.schema)


def read_prediction_log(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a prediction log, validating its header against ``schema``. Empty cells are read as null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    log = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return log.withColumnsRenamed({header: name for name, header in _HEADERS.items()})
