"""DuckDB SQL reference implementations of the named queries.

Each ``.sql`` file defines one query, favoring simplicity over scalability, and may reference
other queries by file name. The tests validate the Spark queries against these results.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources


def build_query(name: str) -> str:
    """Build query ``name`` with its dependencies as CTEs, requiring only the standard tables as views."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    dependencies, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        tables = re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[query_name])
        dependencies[query_name] = [table for table in tables if table in sql_by_name]
        pending += dependencies[query_name]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
