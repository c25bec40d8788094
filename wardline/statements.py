"""Reference DuckDB SQL that defines each job's expected result and is used to validate the Spark code.

Each package keeps its statements in a ``sql`` directory. A statement reads the input tables and may reference other
statements by name. The directive ``-- with bronze as other`` substitutes ``other`` for ``bronze`` throughout.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


def get_statement(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return prepend_ctes(_load_statements()[name])


def get_statement_names() -> set[str]:
    return set(_load_statements())


def prepend_ctes(sql: str) -> str:
    """Prepend the statements that a query depends on as common table expressions (CTEs)."""
    substitutions = dict(_TABLE_SUBSTITUTION_PATTERN.findall(sql))
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(query):
            if name in _load_statements() and name not in ctes:
                body = _load_statements()[substitutions.get(name, name)]
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(sql)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }
