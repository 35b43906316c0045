"""Load the DuckDB reference query for jobs whose result can be expressed in SQL."""

from __future__ import annotations

from pathlib import Path


def load_reference_sql(job_name: str) -> str:
    return Path(__file__).with_name(f"{job_name}.sql").read_text("utf-8")
