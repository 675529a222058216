"""Array helpers, plus two utilities that stop Catalyst from re-evaluating an expensive expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, including inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown, which would recompute it."""
    return F.explode(F.array(value))


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def count_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return F.size(F.filter(values, predicate))


def run_lengths(col_name: str) -> Column:
    """Count the occurrences of each distinct element of a sorted array column, in linear time."""
    run_ends = f"filter(sequence(1, size({col_name})), last -> NOT get({col_name}, last) <=> {col_name}[last - 1])"
    to_lengths = (
        "ends -> transform(ends, (last, run) -> last - coalesce(get(ends, run - 1), 0))"
    )
    is_unique = f"size(array_distinct({col_name})) = size({col_name})"
    return F.expr(
        f"if({is_unique}, array_repeat(1, size({col_name})), transform(array({run_ends}), {to_lengths})[0])"
    )
