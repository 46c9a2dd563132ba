"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from operator import add

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def built_once[T](build: Callable[[], T]) -> Callable[[], T]:
    """Cache a large expression per SparkContext, since building each node requires a JVM call."""
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from columns and Python literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, map(as_column, columns))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: return the sum over rows matching the condition, or 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def min_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: return the minimum over rows matching the condition."""
    return F.min(F.when(condition, as_column(value)))


def max_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: return the maximum over rows matching the condition."""
    return F.max(F.when(condition, as_column(value)))


def map_lookup(mapping: Mapping[str, str], key: ColumnOrName) -> Column:
    """Look up a key in a small, static mapping, returning null if it is missing."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr
