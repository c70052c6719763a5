"""DuckDB statements of what each query returns, keyed by query name.

Each runs over the tables registered as views under their names. The statements live beside
the code they describe; this module only gathers them.
"""

from __future__ import annotations


def statements() -> dict[str, str]:
    from touchline.operators import feeds_sql, history_sql, marts_sql, monitoring_sql, quality_sql, reports_sql, staging_sql
    from touchline.plans import ingest_sql

    out: dict[str, str] = {}
    for module in (staging_sql, marts_sql, reports_sql, feeds_sql, quality_sql, monitoring_sql, history_sql, ingest_sql):
        out.update(module.SQL)
    return out
