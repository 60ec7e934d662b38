"""Array expressions that process each document within its own row, avoiding a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression referenced inside a lambda for every array element. Binding
    it to a lambda variable keeps the cost linear in the document length.
    """
    return transform(array(value), body)[0]


def item_counts(items: Column) -> Column:
    """Count each distinct array item, returning (`term`, `n`) structs in ascending term order."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_items,
                lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, i: struct(
                    get(sorted_items, end).alias("term"),
                    (end - coalesce(get(ends, i - 1), lit(-1))).cast("long").alias("n"),
                ),
            ),
        )

    return let(sort_array(items), run_length_encode)


def first_positions(items: Column) -> Column:
    """Return the 0-based index of each distinct item's first occurrence, in `item_counts` order."""

    def get_run_start_positions(sorted_entries: Column) -> Column:
        def is_run_start(entry: Column, i: Column) -> Column:
            return (i == 0) | ~entry["item"].eqNullSafe(
                get(sorted_entries, i - 1)["item"]
            )

        return F.filter(sorted_entries, is_run_start)["place"]

    indexed = transform(
        items, lambda item, i: struct(item.alias("item"), i.alias("place"))
    )
    return let(sort_array(indexed), get_run_start_positions)


def array_sum(numbers: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def index_in(values: Sequence, item: Column) -> Column:
    """Return the 0-based index of `item` in a short list of literals."""
    return array_position(lit(list(values)), item) - 1


def collect_sorted(key: str, *other_cols: str) -> Column:
    """Aggregate a bounded group into an array of structs sorted by `key`, skipping null keys."""
    return sort_array(
        collect_list(when(col(key).isNotNull(), struct(key, *other_cols)))
    )
