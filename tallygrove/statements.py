"""Reference queries in plain DuckDB SQL that independently verify the Spark plans' results.

Each statement is a file in its package's `sql` directory. A first line such as
`-- uses: residuals` declares other statements to include as CTEs, and `{name(argument)}` expands to
one of the macros in `SCALAR_RULES`.
"""

import re
from functools import cache
from pathlib import Path

_WHITESPACE = r"[\t-\r\x1c-\x20\x85\pZ]"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

SCALAR_RULES = {
    "strip": f"regexp_replace(@, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')",
    "decimal": (
        f"CASE WHEN regexp_full_match(@, '{_DECIMAL}') AND isfinite(TRY_CAST(@ AS DOUBLE))"
        " THEN TRY_CAST(@ AS DOUBLE) END"
    ),
    "integer": "CASE WHEN regexp_full_match(@, '[+-]?[0-9]+') THEN TRY_CAST(@ AS BIGINT) END",
    "snap": "CASE WHEN abs(@) <= 1e-9 THEN 0 ELSE @ END",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the names accepted by `build_statement`."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named result over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{(\w+)\((.*?)\)\}",
            lambda match: SCALAR_RULES[match[1]].replace("@", match[2]),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
