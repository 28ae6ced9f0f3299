"""Helpers for writing aggregates and literals as SQL expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``agg`` or ``select``.

    Example: ``agg(*aliased_exprs(total="sum(item_count)"))``.
    """
    return [
        expr(f"{expression} AS {alias}") for alias, expression in expressions.items()
    ]


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert to naive UTC, the warehouse's storage format. Naive input is assumed to be UTC."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal that, unlike ``lit``, is not shifted by any time zone."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'"
