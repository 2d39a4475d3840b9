"""A keyed permutation of tuples of bounded integers, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.llm.expressions import let

ROUNDS = 10


def field(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a struct of an integer value and its inclusive bounds."""
    parts = {"value": value, "low": F.lit(low), "high": F.lit(high)}
    return F.struct(*(part.cast("bigint").alias(name) for name, part in parts.items()))


def in_range(fields: Column) -> Column:
    return F.forall(
        fields, lambda item: item["value"].between(item["low"], item["high"])
    )


def permute(fields: Column, key: Column) -> Column:
    """Map an array of ``field`` structs to new values. The mapping is a bijection for a given key and set of ranges.

    Uses an alternating Feistel network whose halves are the fields at even and odd indices. Each
    round shifts the fields of one half, modulo their ranges, by a keyed SHA-256 of the
    other half. Results always stay in range, so no cycle walking is needed.
    """

    def apply_round(values: Column, round_idx: Column) -> Column:
        def shift_value(value: Column, idx: Column, other_half: Column) -> Column:
            digest = F.sha2(
                F.concat_ws("|", key, F.size(values), round_idx, idx, other_half), 256
            )
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            low = fields[idx]["low"]
            high = fields[idx]["high"]
            return F.when(
                idx % 2 == round_idx % 2, low + (value - low + shift) % (high - low + 1)
            ).otherwise(value)

        fixed_half = F.filter(values, lambda _, idx: idx % 2 != round_idx % 2).cast(
            "array<string>"
        )
        return let(
            fixed_half,
            lambda half: F.transform(
                values, lambda value, idx: shift_value(value, idx, half)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), fields["value"], apply_round
    )
