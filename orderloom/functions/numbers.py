"""Decimal types, parsing and arithmetic for quantities and money.

Decimals are required because the price rules have exact thresholds: in binary floating point, the difference
between 3.57 and 3.40 is slightly under 5% and would be misclassified.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY = "decimal(18,3)"
PRICE = "decimal(18,4)"
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# The exponent is bounded because rescaling a number like 1e-999999999 would stall the task.
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})? *\z"
# A number with a longer exponent overflows, unless its mantissa is zero or it underflows to zero.
_ZERO_OR_UNDERFLOW_PATTERN = r"^ *[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?|(?:\d{1,9000}+(?:\.\d*+)?|\.\d++)[eE]-)\d++ *\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number in decimal-point notation, rounding half away from zero. Return null on bad input or overflow."""
    return (
        F.when(text.rlike(_NUMBER_PATTERN), text)
        .when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .try_cast(data_type)
    )


def parse_quantity(text: Column) -> Column:
    """Parse a customer quantity with up to twelve integer digits and up to three decimals after a point or comma."""
    return F.when(
        text.rlike(r"^\d{1,12}(?:[.,]\d{1,3})?\z"), F.translate(text, ",", ".")
    ).cast(QUANTITY)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price, rounding half away from zero to cents. Return null on overflow."""
    return (quantity * unit_price).try_cast(AMOUNT)


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return F.ifnull(F.sum(values), F.lit(0))


def sum_amounts(amounts: Column | str) -> Column:
    """Sum the non-null amounts in an array, returning zero if there are none."""
    return F.aggregate(
        F.array_compact(amounts),
        F.lit(0).cast(TOTAL),
        lambda total, amount: (total + amount).cast(TOTAL),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
