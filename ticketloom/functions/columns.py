"""Small general-purpose column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ticketloom.model import Lookup


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def map_lookup(lookup: Lookup, key: Column | str) -> Column:
    """Look up `key` in `lookup`, falling back to its default. The result is never null."""
    default = F.lit(lookup.default)
    if not lookup.entries:
        return default
    lookup_map = F.map_from_arrays(
        F.lit(list(lookup.entries)), F.lit(list(lookup.entries.values()))
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(key)), default)


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise` if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(otherwise)
    )


def argmax_column(columns: Iterable[str]) -> Column:
    """Return the name of the numeric column with the largest value, breaking ties by ascending name."""
    sort_keys = (
        F.struct((-F.col(name)).alias("negated"), F.lit(name).alias("name"))
        for name in columns
    )
    return F.array_min(F.array(*sort_keys))["name"]


def explode_values(values: Iterable[str | int]) -> Column:
    """Explode a small list of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown without changing the result.

    Catalyst pushes a filter below a projection by inlining the projected expression at each reference.
    It does not push the filter through a generator, so an expensive parse used in a filter still runs once.
    """
    return F.explode(F.array(value))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor`. The result is exact even beyond a double's 53-bit precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def share_of_group(value: Column | str, *keys: str) -> Column:
    """Divide `value` by its sum over a window partitioned by `keys`. Intended for aggregates with few rows per key."""
    return F.try_divide(as_column(value), F.sum(value).over(Window.partitionBy(*keys)))


def digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the given string, numeric or date columns.

    Each value is length-prefixed, so null differs from an empty string and ("ab", "c") from ("a", "bc").
    """
    string_cols = [as_column(column).cast("string") for column in columns]
    parts = (
        part
        for string_col in string_cols
        for part in (F.ifnull(F.octet_length(string_col), F.lit(-1)), string_col)
    )
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def is_urgent() -> Column:
    """Return a null-safe check that a ticket's priority is exactly URGENT."""
    return F.col("priority").eqNullSafe("URGENT")
