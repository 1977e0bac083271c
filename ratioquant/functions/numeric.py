"""Numeric column expressions that represent missing, undefined and infinite values as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a column, escaping it so that dots are literal. Columns are returned unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the file scan.
    """
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return is_true(condition).cast("long")


def sum_or_zero(count: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum a count, returning 0 instead of null when there are no values."""
    count = as_column(count)
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))


def coefficient_of_variation(value: ColumnOrName) -> Column:
    """Aggregate function: divide the population standard deviation by the mean, returning null if the mean is 0."""
    return F.try_divide(F.stddev_pop(value), F.avg(value))


def root_mean_square(value: ColumnOrName) -> Column:
    """Aggregate function: return the square root of the mean of the squared values."""
    value = as_column(value)
    return F.sqrt(F.avg(value * value))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate function: check for more than one distinct value. Unlike a variance, this has no rounding error."""
    return F.max(value) > F.min(value)


def clip(value: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the range [``lower``, ``upper``], preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between the two values on either side of a fractional position in a sorted list."""
    interpolated = (F.ceil(position) - position) * lower + (
        position - F.floor(position)
    ) * upper
    return F.when(lower == upper, lower).otherwise(interpolated)
