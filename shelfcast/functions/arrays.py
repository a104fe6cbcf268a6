"""Expressions over day arrays, where element N (1-based) is day N and null means unknown."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    element_at,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from shelfcast.functions.binding import bind_sql, bind_value
from shelfcast.functions.numbers import int_divide, percentile_rank, ratio


def build_dense_array(chunks_sql: str) -> Column:
    """Build an array with each chunk's `values` at its 0-based `offset`, filling gaps with nulls.

    `chunks_sql` is SQL for an array of such structs, sorted by offset and all of equal length.
    Chunks must either be disjoint or share an offset, in which case the last non-null value wins.
    """
    # The chunks from `first` to `last` either share an offset or form a contiguous run. Nearly all
    # chunks belong to long runs, which are copied in bulk.
    is_contiguous = "get(offsets, i - 1) + width <=> get(offsets, i)"
    boundaries = f"filter(sequence(0, array_size(offsets)), i -> not {is_contiguous})"
    candidate_starts = (
        f"array_distinct(flatten(transform({boundaries}, i -> array(i - 1, i, i + 1))))"
    )
    is_new_offset = (
        "get(offsets, i) is not null and not get(offsets, i - 1) <=> get(offsets, i)"
    )
    last = "coalesce(get(firsts, part + 1), size(offsets)) - 1"
    merge_fn = (
        "(below, i) -> zip_with(values[i], below, (new, old) -> coalesce(new, old))"
    )
    coalesced = f"aggregate(sequence(first + 1, {last}), values[first], {merge_fn})"
    concatenated = f"flatten(slice(values, first + 1, {last} - first + 1))"
    multi_chunk_values = (
        f"if(offsets[first] = offsets[first + 1], {coalesced}, {concatenated})"
    )
    merged = f"if(first = {last}, values[first], {multi_chunk_values})"
    gap_size = "offsets[first] - coalesce(get(offsets, first - 1) + width, 0)"
    padded = f"array(array_repeat(null, {gap_size}), {merged})"
    return expr(
        bind_sql(
            f"flatten(flatten(transform(firsts, (first, part) -> {padded})))",
            pieces=chunks_sql,
            offsets="pieces.offset",
            values="pieces.values",
            width="size(get(values, 0))",
            firsts=f"filter({candidate_starts}, i -> {is_new_offset})",
        )
    )


def collect_dense_array(index: str, value: str) -> Column:
    """Aggregate rows into an array with each `value` at its 0-based `index`.

    Each row should have a distinct index, so the index range bounds the group size.
    """
    return build_dense_array(
        f"sort_array(collect_list(struct({index} as offset, array({value}) as values)))"
    )


def blank(values: str, first_day: str, days: str) -> Column:
    """Set `values` to null before `first_day` and on each of the distinct `days`.

    All arguments are SQL expressions. The segments between masked days are copied in bulk, which
    is far cheaper than testing every day.
    """
    days_in_range = f"filter({days}, day -> day between {first_day} and size({values}))"
    segment_stops = f"array_append(sort_array({days_in_range}), size({values}) + 1)"
    segment_start = f"coalesce(get(stops, index - 1) + 1, {first_day})"
    null_padding = f"array_repeat(null, if(index = 0, {first_day} - 1, 1))"
    segment = f"array({null_padding}, slice(unpacked, {segment_start}, greatest(stop - {segment_start}, 0)))"
    masked = f"flatten(flatten(transform(stops, (stop, index) -> {segment})))"
    return expr(bind_sql(masked, stops=segment_stops, unpacked=_copy_array_sql(values)))


def value_on_day(values: Column | str, day: Column) -> Column:
    """Return the value for `day`, or null if it is out of bounds."""
    return get(values, day - 1)


def span(values: Column | str, first_day: Column, length: int) -> Column:
    """Return `length` values starting at `first_day`, with nulls for out-of-bounds days."""
    indexes = sequence(first_day - 1, first_day + (length - 2))
    return transform(indexes, lambda index: get(values, index))


def first_day_where(
    values: Column | str, condition: Callable[[Column], Column]
) -> Column:
    """Return the first day whose value satisfies `condition`, or null if there is none."""
    position = array_position(transform(values, lambda value: condition(value)), True)
    return bind_value(position, lambda day: when(day > 0, day.cast("int")))


def first_sale_day(units: Column | str) -> Column:
    """Return the first day with positive units, or null if the series has no sales."""
    return first_day_where(units, lambda value: value > 0)


def filter_positive(values: Column | str) -> Column:
    """Return the positive values, preserving order."""
    return F.filter(values, lambda value: value > 0)


def count_non_null(values: Column | str) -> Column:
    """Count the non-null values."""
    return size(array_compact(values)).cast("long")


def total(values: Column | str) -> Column:
    """Return the sum of the non-null integers, or 0 if there are none."""
    zero = lit(0).cast("long")
    return aggregate(values, zero, lambda acc, value: acc + coalesce(value, zero))


def mean(values: Column | str) -> Column:
    """Return the mean of the non-null integers, or null if there are none."""
    return bind_value(
        array_compact(values), lambda non_null: ratio(total(non_null), size(non_null))
    )


def median(values: Column | str) -> Column:
    """Return the exact median of an array without nulls, or null if it is empty."""

    def median_of_sorted(sorted_values: Column) -> Column:
        count = size(sorted_values)
        return (
            get(sorted_values, int_divide(count - 1, 2)) / 2
            + get(sorted_values, int_divide(count, 2)) / 2
        )

    return bind_value(sort_array(values), median_of_sorted)


def percentile_of_sorted(sorted_values: Column | str, percent: Column) -> Column:
    """Return the nearest-rank percentile of a sorted array, with `percent` on a 0-100 scale."""
    return get(
        sorted_values, (percentile_rank(size(sorted_values), percent) - 1).cast("int")
    )


def aggregate_before_days(
    values: str,
    days: str,
    initial_state: Column,
    merge_fn: Callable[[Column, Column], Column],
) -> Column:
    """For each of the ascending `days`, fold all earlier values into a state using `merge_fn`.

    Each state resumes from the previous one, so the values are read once for any number of days.
    """

    def compute_states(values_copy: Column) -> Column:
        def append_next_state(states: Column, day: Column) -> Column:
            resume_day = greatest(get(days, size(states) - 2), lit(1))
            new_values = F.slice(
                values_copy, resume_day, greatest(day - resume_day, lit(0))
            )
            return array_append(
                states, aggregate(new_values, element_at(states, -1), merge_fn)
            )

        return F.slice(
            aggregate(days, array(initial_state), append_next_state), 2, size(days)
        )

    return bind_value(expr(_copy_array_sql(values)), compute_states)


def _copy_array_sql(values: str) -> str:
    """Return SQL that copies an array for repeated slicing.

    Inside a lambda, slicing the column directly would decode the whole array for every slice.
    """
    return f"slice({values}, 1, size({values}))"
