"""Normalise and parse manually entered text. Invalid input returns null, regardless of ANSI mode.

Spark's casts alone are too lenient for data quality checks: they accept ``2024`` as a date, ``3d`` as a number
and a tab as padding. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lit, nullif, substring_index, trim, when

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+\.[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUANTITY_PATTERN = r"\A\+?[0-9]++(\.[0-9]*+)?\z"
_UNSIGNED_NUMBER_PATTERN = r"\A\+?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def title_case(column: str) -> Column:
    """Trim leading and trailing spaces and capitalise each space-separated word."""
    return initcap(trim(column))


def parse_id(text: Column) -> Column:
    """Parse an id as a 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_units(text: Column) -> Column:
    """Parse a quantity as a positive 32-bit integer, truncating any fractional part."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return nullif(when(text.rlike(_QUANTITY_PATTERN), integer_part), lit(0))


def parse_price(text: Column) -> Column:
    """Parse a price as a finite, positive double."""
    # ``nullif`` evaluates its argument once, whereas a ``when`` on the number would parse it three times.
    number = when(text.rlike(_UNSIGNED_NUMBER_PATTERN), text.try_cast("double"))
    return nullif(nullif(number, lit(0.0)), lit(float("inf")))
