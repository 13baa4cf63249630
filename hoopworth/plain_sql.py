"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are in the ``sql`` directory next to each job's code. They favour obvious
correctness over speed, and the tests compare every job against its statement. A
``-- uses: a, b`` line declares dependencies on other statements, which are included as named CTEs.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (
        files("hoopworth") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_load_statements())


def build_plain_sql(name: str) -> str:
    """Build a self-contained query from a statement and its transitive dependencies."""
    ctes: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = _load_statements()[cte_name]
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_with_dependencies(dependency)
        ctes.setdefault(cte_name, sql)

    add_with_dependencies(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
