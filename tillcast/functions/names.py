"""Quoting for column names that come from the data and may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return a reference to the column ``name``, treating special characters literally."""
    return expr(quoted(name))
