"""Film-catalogue jobs, each a function of ``(spark, tables_dir)``.

Beside the job modules, ``<job>.sql`` files state a job's expected result in
DuckDB SQL over the input tables (registered as views under their own names);
the tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def result_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result, for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
