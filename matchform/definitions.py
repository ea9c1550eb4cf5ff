"""Reference DuckDB SQL definitions of each job's output.

Every package has a ``sql`` directory with one file per job. The queries favour clarity over scalability and use global
windows and range joins freely, so they serve as both an independent check and a concise specification of the Spark
code. A query may reference the input tables and other definitions by name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))}


def list_sql_definitions() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_FILES)


def build_sql_query(name: str) -> str:
    """Build a query that reads only the input tables, including the definitions it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _FILES and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
