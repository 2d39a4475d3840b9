"""Binary search over literal bucket boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encode_boundary(columns: Sequence[str]) -> Column:
    """Serialize a row's ``columns`` as a JSON boundary for ``with_bucket_index``."""
    return F.to_json(F.struct(*columns), _MICROSECOND_TIMESTAMP_OPTIONS)


def with_bucket_index(
    df: DataFrame, output_col: str, columns: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Add ``output_col``, the number of ``boundaries`` (sorted ascending) strictly less than each row's ``columns``.

    Each binary search step is a projection containing only that step's candidate pivots. This keeps
    the search in generated code and embeds each boundary in the query plan only once.
    """
    boundaries_type = ArrayType(df.select(*columns).schema)
    df = df.withColumns({"_position": F.struct(*columns), output_col: F.lit(0)})
    for step in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(boundaries[2**step - 1 :: 2 ** (step + 1)])
        pivot = F.get(
            F.from_json(
                F.lit(f"[{pivots_json}]"),
                boundaries_type,
                _MICROSECOND_TIMESTAMP_OPTIONS,
            ),
            output_col,
        )
        df = df.withColumn(
            output_col,
            2 * F.col(output_col) + F.when(pivot < F.col("_position"), 1).otherwise(0),
        )
    return df.drop("_position")
