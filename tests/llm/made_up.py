"""Texts that are made up for the tests: random prose, junk, and the odd rows that every operator must take."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import create_small_dataframe

_SYLLABLES = "ba ko ri mu sel tan or ge lu pi né ßa dor fi ven".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    endings = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(endings)
        for _ in range(words)
    )


def junk(seed: int, words: int = 120) -> str:
    tokens = prose(seed, words).split()
    return [" | ".join(tokens), "### ".join(tokens), "!! ".join(tokens).upper()][
        seed % 3
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


LONG_TEXT = prose(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "two\u00a0Words here ",
    "x\x00y \x1c ÄÖÜ İ 漢字 🙂 it's  <|endoftext|>\r\n\r\n",
    "same " * 50,
    "line\n\nline\nline \n\n\nline",
    "z" * 3000,
    LONG_TEXT,
]

# Includes a row with a null ID and a duplicated last row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (None, prose(1)),
    (-5, prose(2)),
    (-5, prose(2)),
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_id _kinds _salt row count content score attention license licenses dice pseudonyms fingerprint component_id "
    "n_words kept quality label length offset rank shard token_ids host path rule verdict payload"
).split()


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
