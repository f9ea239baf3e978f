"""Helpers for the array columns of search documents and for their external ids and field names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    concat,
    concat_ws,
    get,
    instr,
    lit,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from quadmill.schemas import ENTRIES_TYPE

# JSON field name prefixes for a property's values, points and shapes.
PROPERTY_PREFIX = "p_"
POINT_PREFIX = "_geopoint_"
SHAPE_PREFIX = "_geoshape_"
# Name of the default graph in JSON documents.
DEFAULT_CONTEXT = "null"


def document_id(uri: Column | str, context: Column | str) -> Column:
    return concat_ws(" ", uri, context)


def field_name(property_iri: Column | str, prefix: str = PROPERTY_PREFIX) -> Column:
    """Return a property's JSON field name. Dots become carets because search engines treat dots as nesting."""
    return concat(lit(prefix), replace(property_iri, lit("."), lit("^")))


def property_from_field_name(name: Column, prefix: str = PROPERTY_PREFIX) -> Column:
    """Invert `field_name`, returning null if the name lacks the prefix."""
    return when(
        name.startswith(prefix),
        replace(substr(name, lit(len(prefix) + 1)), lit("^"), lit(".")),
    )


def entry(property_iri: Column | None, literal: Column) -> Column:
    """Build a (property, literal) struct. An entry without a property belongs to the catch-all field."""
    return struct(
        lit(property_iri).cast("string").alias("property"), literal.alias("literal")
    )


def clean_values(values: Column | str) -> Column:
    """Remove nulls from a string array, treating a null array as empty."""
    return coalesce(array_compact(values), array().cast("array<string>"))


def clean_entries(entries: Column | str) -> Column:
    """Remove entries that are null or have a null field, treating a null array as empty."""
    valid_entries = F.filter(
        entries, lambda item: item["property"].isNotNull() & item["literal"].isNotNull()
    )
    return coalesce(valid_entries, array().cast(ENTRIES_TYPE))


def entries_except(entries: Column, excluded: Column) -> Column:
    """Return the distinct entries that are not in ``excluded``.

    Entries are encoded as strings because Spark hashes strings but compares structs pairwise.
    """

    def encode_entries(items: Column) -> Column:
        return transform(
            items,
            lambda item: concat(F.hex(item["property"]), lit(" "), item["literal"]),
        )

    def decode_entry(encoded: Column) -> Column:
        return entry(
            unhex(substring_index(encoded, " ", 1)),
            substr(encoded, instr(encoded, " ") + 1),
        )

    return transform(
        array_except(encode_entries(entries), encode_entries(excluded)), decode_entry
    )


def group_entries(entries: Column) -> Column:
    """Group an entry array by property into structs of ``property`` and its sorted ``values``."""
    return aggregate_array_by_key(
        entries,
        lambda item: item["property"],
        lambda first, group: struct(
            first["property"].alias("property"), group["literal"].alias("values")
        ),
    )


def count_entries(entries: Column) -> Column:
    """Count each distinct entry in an array, returning structs of ``property``, ``literal`` and ``copies``."""
    return aggregate_array_by_key(
        entries,
        lambda item: item,
        lambda first, group: first.withField("copies", size(group).cast("long")),
    )


def aggregate_array_by_key(
    items: Column,
    key: Callable[[Column], Column],
    agg_fn: Callable[[Column, Column], Column],
) -> Column:
    """Group an array within its row in O(n log n) by sorting it and aggregating consecutive items with equal keys."""

    def aggregate_sorted(sorted_items: Column) -> Column:
        def find_group_end(item: Column, index: Column) -> Column:
            is_last = (index == size(sorted_items) - 1) | ~key(item).eqNullSafe(
                key(get(sorted_items, index + 1))
            )
            return when(is_last, index + 1)

        def aggregate_groups(end_offsets: Column) -> Column:
            def aggregate_group(end: Column, index: Column) -> Column:
                start = coalesce(get(end_offsets, index - 1), lit(0))
                return agg_fn(
                    get(sorted_items, start),
                    F.slice(sorted_items, start + 1, end - start),
                )

            return transform(end_offsets, aggregate_group)

        return _evaluate_once(
            F.filter(
                transform(sorted_items, find_group_end), lambda end: end.isNotNull()
            ),
            aggregate_groups,
        )

    return _evaluate_once(sort_array(items), aggregate_sorted)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind an expression to a lambda variable so that nested lambdas do not re-evaluate it for every element."""
    return transform(array(value), body)[0]
