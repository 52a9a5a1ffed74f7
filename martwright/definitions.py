"""Reference SQL definitions of the queries, used to verify their results on DuckDB.

Each package stores them in its `sql` folder, one SELECT per file, named after its result. They
are written for clarity rather than speed, and may reference each other as tables.
"""

import re
from functools import cache
from pathlib import Path

TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_definition_sql(name: str) -> str:
    """Build a standalone query for `name` over the feed tables, with its dependencies as CTEs."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        for dependency in TABLE_NAME.findall(statements[table]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[table] = f"{table} AS (\n{statements[table]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
