"""Helpers for inspecting Spark query plans."""

import re
from contextlib import redirect_stdout
from io import StringIO


def explain_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df):
    """Return the operator names in the physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)
