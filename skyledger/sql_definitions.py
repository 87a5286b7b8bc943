"""Reference definitions of each query in DuckDB SQL, used to test the Spark jobs against a second engine.

Each definition is named after its query and stored in the ``sql`` directory next to it. It references input tables
by name, and a ``{name}`` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _FILES


def standalone_sql(name: str) -> str:
    """Return a single statement over the input tables, with referenced definitions inlined as subqueries."""
    return re.sub(
        r"\{(\w+)\}",
        lambda match: f"(\n{standalone_sql(match[1])})",
        _FILES[name].read_text(),
    )
