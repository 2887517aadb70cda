"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of downstream filters.

    The optimizer inlines a projected expression into every filter that references it, but it
    cannot push a filter below the generator that produces the column.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(expr), func)[0]
