"""Compose SQL statements from named sub-statements (common table expressions).

The reference SQL kept beside each operator states what the operator
returns in plain SQL over the raw tables; statements build on each other by
naming earlier ones as CTEs.
"""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """``WITH name AS (sql), ... body``; later views may use earlier ones."""
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"


def normalized(col: str) -> str:
    """SQL for a channel value trimmed of spaces, lower-cased, blank as (not set)."""
    return f"coalesce(nullif(lower(trim({col}, ' ')), ''), '(not set)')"


def money(col: str) -> str:
    """SQL for an amount as an exact decimal."""
    return f"CAST({col} AS DECIMAL(18,6))"


def rounded(expr: str) -> str:
    """SQL rounding half up to three places as DECIMAL(18,3)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,6)), 3) AS DECIMAL(18,3))"
