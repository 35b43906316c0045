"""Load the reference SQL that defines a job's expected result."""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_reference_sql(name: str) -> str:
    """Return the DuckDB query in `<name>.sql`, expanding each `{{other}}` into a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_reference_sql(match[1])})", path.read_text("utf-8")
    )


def has_reference_sql(name: str) -> bool:
    return any(Path(__file__).parent.glob(f"*/{name}.sql"))
