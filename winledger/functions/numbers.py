"""Numeric helpers, including order-independent sums and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, rint, when

DECIMALS = 6
_SCALE_FACTOR = 10.0**DECIMALS


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def round_to_precision(value: Column | str) -> Column:
    """Round a double to six decimal places, so that 0.1 + 0.2 equals 0.3. Adding zero normalizes -0.0 to 0.0."""
    return rint(as_column(value) * _SCALE_FACTOR) / _SCALE_FACTOR + 0.0


def exact(value: Column | str) -> Column:
    """Cast a number to a decimal, rounding to six places."""
    return as_column(value).cast(f"decimal(38,{DECIMALS})")


def deterministic_sum(value: Column | str) -> Column:
    """Sum values rounded to six decimal places, returning a double that does not depend on partitioning.

    Floating-point sums vary in their last digits between runs, which would make tie-breaking in ranks
    nondeterministic. Integer sums are exact, so millions, units and millionths are summed separately and
    combined as decimals once per group. This is several times faster than casting each row to decimal, and
    is exact for trillions of rows with a total of up to 9e21.
    """
    value = as_column(value)
    rounded = rint(value)
    millions = rint(value / _SCALE_FACTOR)
    units = rounded - millions * _SCALE_FACTOR
    millionths = rint((value - rounded) * _SCALE_FACTOR)
    total = (
        F.sum(millions).try_cast("decimal(20,0)") * expr("1000000BD")
        + F.sum(units.try_cast("long"))
        + F.sum(millionths.try_cast("long")) * expr("0.000001BD")
    )
    return coalesce(total.cast("double"), F.sum(millions) * _SCALE_FACTOR)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null unless the denominator is positive, since a cost per negative WAR is meaningless."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return nanvl(value, lit(None))
