"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    named_struct,
    sort_array,
    struct,
    when,
    xxhash64,
)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Defaults to null unless ``otherwise`` is chained."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted names of all conditions that are true, or an empty array if none are."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is not found."""
    return first_match((key == map_key, value) for map_key, value in mapping.items())


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to which of them are null."""
    return xxhash64(*columns, *map(isnull, columns))


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum."""
    return total(row_hash(*columns).cast("decimal(28, 0)")).cast("string")


def collect_ordered_list(value: Column | str, sort_key: Column | str) -> Column:
    """Collect values, including nulls, into an array ordered by ``sort_key``, which must be unique."""
    pairs = collect_list(named_struct(lit("place"), sort_key, lit("value"), value))
    return sort_array(pairs).getField("value")


def nulls_last_key(columns: Iterable[str]) -> Column:
    """Build a struct sort key equivalent to ordering by the columns ascending with nulls last."""
    fields = [
        field
        for name in columns
        for field in (isnull(name).alias(f"{name}_is_null"), col(name))
    ]
    return struct(*fields)
