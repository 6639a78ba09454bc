"""Independent DuckDB SQL reference implementations, used by the tests to verify query results.

Each package's ``sql/<name>.sql`` file defines one relation over the tables of an extract. The SQL
favours readability over scalability and may reference relations defined in other such files.
A ``-- reading <relation> for <table>`` directive substitutes that relation for the table.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- reading (\w+) for (\w+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by relation name."""
    paths = sorted(Path(__file__).parents[1].glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_relation_sql(name: str) -> str:
    """Build a self-contained SQL query for the named relation."""
    return prepend_ctes(definitions()[name])


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each relation that the query depends on, directly or transitively."""
    substitutions = {
        table: relation for relation, table in _SUBSTITUTION_PATTERN.findall(query)
    }
    ctes: dict[str, str] = {}

    def substitute_table(match: re.Match) -> str:
        return f"{match[1]} {substitutions.get(match[2], match[2])}"

    def add_cte(name: str, sql: str) -> None:
        if name not in substitutions.values():
            sql = _TABLE_REFERENCE_PATTERN.sub(substitute_table, sql)
        for _, dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in definitions() and dependency not in ctes:
                add_cte(dependency, definitions()[dependency])
        ctes[name] = sql

    add_cte("final_rows", query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM final_rows"
