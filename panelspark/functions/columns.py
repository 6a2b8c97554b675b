"""Helpers for building and aliasing columns."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call that `lit` makes per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def stack_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Return a generator expression that explodes each input row into the given rows.

    Unlike `DataFrame.unpivot`, it supports multiple value columns and preserves the input partitioning.
    """
    return F.inline(F.array(*(F.struct(*alias_columns(**row)) for row in rows)))


def evaluate_once(**columns: ColumnOrName) -> Column:
    """Wrap the columns in a single-row generator so Spark does not inline their expressions into later filters."""
    return stack_rows([columns])
