"""Looking at physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()


def count_operators(rows: DataFrame, name: str) -> int:
    return len(re.findall(rf"[+:]- (?:\*\(\d+\) )?{name}\b", get_physical_plan(rows)))
