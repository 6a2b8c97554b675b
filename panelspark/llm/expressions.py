"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative `combine` (sum or maximum) of an array of non-negative integers.

    Each append copies the array, so long arrays are scanned in blocks to avoid quadratic time.
    """

    def scan_block(block: Column, carry: Column) -> Column:
        totals = F.aggregate(
            block,
            F.array(carry),
            lambda acc, x: F.array_append(acc, combine(_last(acc), x)),
        )
        return F.slice(totals, 2, _SCAN_BLOCK_SIZE)

    def scan_array(array: Column) -> Column:
        return F.aggregate(
            F.sequence(
                F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
            ),
            F.array(F.array(F.lit(0))),
            lambda acc, pos: F.array_append(
                acc,
                scan_block(F.slice(array, pos, _SCAN_BLOCK_SIZE), _last(_last(acc))),
            ),
            F.flatten,
        )

    return let(values, scan_array)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def _last(array: Column) -> Column:
    return F.element_at(array, -1)
