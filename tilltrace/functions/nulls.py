"""Nullability hints for the optimiser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def mark_non_nullable(column: Column | str, placeholder: str | int = "") -> Column:
    """Mark a column known to have no nulls as non-nullable. `placeholder` need only match its type.

    Otherwise, joining on the column pushes an IsNotNull filter to the scan and evaluates it twice.
    """
    return coalesce(column, lit(placeholder))
