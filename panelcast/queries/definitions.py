"""Reference definitions in DuckDB SQL, used by the tests to verify query results.

Each definition is a `.sql` file next to its query. It can include another definition with `{{that_name}}`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`. Queries based on fitted models or sketches have none."""
    return name in _files()


def load_definition(name: str) -> str:
    """Return the SQL for `name` with all includes expanded. It expects views named after the input tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_definition(match[1])})",
        _files()[name].read_text("utf-8"),
    )
