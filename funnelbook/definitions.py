"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each definition is stored in an ``sql`` directory next to its job. Jobs never run them: they are independent
implementations that the tests compare the Spark jobs against. ``{{ name }}`` includes another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition. Sampling, estimation and model jobs do not."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return the definition, with includes expanded, as a single query over views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
