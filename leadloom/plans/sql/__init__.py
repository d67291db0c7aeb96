"""DuckDB reference SQL for independently validating the results of the exact queries.

Each `NAME.sql` reads the tables in a data directory through views of the same name. It may also use the CTEs in
`shared/` and the `WHITE_SPACE` placeholder, which expands to the characters that stripping removes.
"""

import re
from importlib import resources

from leadloom.functions.text import WHITESPACE

_SQL_DIR = resources.files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a query's self-contained SQL, with shared CTEs included and `WHITE_SPACE` expanded."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_SQL_DIR / "shared").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in shared_ctes and relation not in required_ctes:
                collect_dependencies(shared_ctes[relation])
                required_ctes[relation] = shared_ctes[relation]

    sql = (_SQL_DIR / f"{name}.sql").read_text("utf-8")
    collect_dependencies(sql)
    if required_ctes:
        cte_sql = ",\n".join(
            f"{relation} AS MATERIALIZED (\n{body})"
            for relation, body in required_ctes.items()
        )
        sql = f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"
    return sql.replace(
        "WHITE_SPACE", " || ".join(f"chr({ord(char)})" for char in WHITESPACE)
    )
