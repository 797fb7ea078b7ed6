"""Reading physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_plan(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def get_final_plan(rows: DataFrame) -> str:
    rows.toArrow()
    return get_plan(rows).partition("== Initial Plan ==")[0]


def get_plan_operators(rows: DataFrame) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", get_plan(rows))


def get_shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"(?m)^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", ",".join(inputs)))
