"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

Tables are views named after their Parquet files.  Store time in the default
zone (UTC) is ``timezone('UTC', instant)``.
"""

from __future__ import annotations

from quoteloom.schema import Kind


def q(name: str) -> str:
    return f'"{name}"'


def cols(names, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{q(n)}" for n in names)


def bad_row(kind: Kind, alias: str) -> str:
    """SQL condition: the row breaks a key or code rule."""
    a = alias
    cond = (
        f"({a}.symbol IS NULL OR {a}.symbol = '' OR {a}.exchange IS NULL OR {a}.exchange = '' "
        f"OR {a}.exchange NOT IN (SELECT code FROM exchange_codes)"
    )
    if kind.has_interval:
        cond += (
            f" OR {a}.\"interval\" IS NULL OR {a}.\"interval\" = '' "
            f"OR {a}.\"interval\" NOT IN (SELECT code FROM interval_codes)"
        )
    return cond + ")"


def accepted_cte(kind: Kind) -> str:
    """CTE ``accepted``: normalized rows of accepted batches (batch_id + store columns)."""
    store_cols = ", ".join(
        "timezone('UTC', f.datetime) AS datetime" if c == "datetime" else f"f.{q(c)}"
        for c in kind.column_names
    )
    return (
        f"accepted AS (SELECT f.batch_id, {store_cols} FROM {kind.name}_feed f "
        f"WHERE f.batch_id NOT IN (SELECT b.batch_id FROM {kind.name}_feed b WHERE {bad_row(kind, 'b')}))"
    )


def key_match(kind: Kind, left: str, right: str) -> str:
    return " AND ".join(f"{left}.{q(c)} = {right}.{q(c)}" for c in kind.key)


def resolved_cte(kind: Kind) -> str:
    """CTEs ``accepted``, ``first_claim`` and ``resolved`` (accepted rows + ``stored``)."""
    key = cols(kind.key)
    return (
        accepted_cte(kind)
        + f", first_claim AS (SELECT {key}, min(batch_id) AS first_batch FROM accepted GROUP BY {key})"
        + f", resolved AS (SELECT a.*, (a.batch_id = c.first_batch AND NOT EXISTS "
        f"(SELECT 1 FROM {kind.name}_history h WHERE {key_match(kind, 'h', 'a')})) AS stored "
        f"FROM accepted a JOIN first_claim c ON {key_match(kind, 'a', 'c')})"
    )
