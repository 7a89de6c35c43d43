"""Reference DuckDB SQL that defines each query's expected result, without regard to scale.

The statements live in the `sql` directory next to each query's code, and the tests compare the
Spark jobs against them. A `{{name}}` placeholder includes the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Return statement `name` with includes expanded. It reads views named after input tables."""
    statement = definition_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{sql_definition(match[1])}\n)", statement
    )
