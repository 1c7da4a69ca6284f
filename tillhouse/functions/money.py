"""Exact, overflow-safe arithmetic on monetary amounts.

Tables store amounts as doubles, but a floating-point sum of fractional values depends on task completion order.
Amounts are therefore summed as whole cents, and only the results are converted back. Cents are also stored as
doubles: they are exact up to 2^53, the limit at which a result can still represent cents, and beyond that they
lose precision where an integer or a decimal would overflow.

* Use ``to_cents`` for feeds whose amounts are known to be whole cents.
* Use ``AmountTotal`` for unvalidated amounts, which may be extremely large or have sub-cent precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when, zeroifnull

# The additive parts of an amount: whole cents, the sub-cent remainder in units of 10^-12, and any oversized amount.
AMOUNT_PARTS = ("centavos", "fraccion", "desmedido")

_LARGE_AMOUNT_THRESHOLD = 1e11
_EXACT_DECIMAL_TYPE = "decimal(37,12)"
_CENT = Decimal("0.01")
_FRACTION_UNIT = Decimal("1e-12")


def to_cents(amount_col: str) -> Column:
    """Convert a whole-cent amount to cents."""
    return rint(col(amount_col) * 100)


def line_cents(price_col: str = "precio_unitario_gtq") -> Column:
    """Return the line total in cents: units times a whole-cent price."""
    return col("unidades") * to_cents(price_col)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount, normalising negative zero to zero."""
    return (col(cents) if isinstance(cents, str) else cents) / 100 + 0.0


def percent_of(cents: Column, percent: int) -> Column:
    """Return ``percent`` % of a positive number of cents, rounded half-up to a cent."""
    hundredths = cents * percent + 50
    return (hundredths - hundredths % 100) / 100


def cents_differ(left: Column, right: Column) -> Column:
    """Check whether two values in cents differ, tolerating floating-point error beyond 2^53."""
    return F.abs(left - right) > when(
        F.abs(right) > 2.0**53, F.abs(right) * 2.0**-50
    ).otherwise(0)


def split_amount(amount_col: str) -> dict[str, Column]:
    """Split an amount's printed decimal value into ``AMOUNT_PARTS``, to twelve decimal places.

    Oversized amounts are summed separately, so one such amount and its refund cannot round away normal sales.
    """
    amount = col(amount_col)
    whole_cents = to_cents(amount_col)
    in_range = F.abs(amount) < _LARGE_AMOUNT_THRESHOLD
    remainder = amount.cast("decimal(24,12)") - whole_cents.cast("decimal(14,0)") * lit(
        _CENT
    )
    fraction = when(
        in_range & (whole_cents / 100 != amount),
        rint(remainder.cast("double") / float(_FRACTION_UNIT)),
    )
    return dict(
        zip(
            AMOUNT_PARTS,
            [when(in_range, whole_cents), fraction, when(~in_range, amount)],
            strict=True,
        )
    )


@dataclass(frozen=True)
class AmountTotal:
    """A sum of amounts, stored as the sums of their ``AMOUNT_PARTS``."""

    whole_cents: Column
    fraction: Column
    outsized: Column

    @classmethod
    def of(cls, amount_col: str) -> AmountTotal:
        """Aggregate a column of amounts."""
        return cls(*map(F.sum, split_amount(amount_col).values()))

    @classmethod
    def of_parts(cls) -> AmountTotal:
        """Aggregate the columns produced by ``split_amount``, or partial sums of them."""
        return cls(*map(F.sum, AMOUNT_PARTS))

    @classmethod
    def of_cents(cls, total_cents: Column) -> AmountTotal:
        """Wrap a sum already computed in whole cents."""
        return cls(total_cents, lit(None).cast("double"), lit(None).cast("double"))

    def amount(self) -> Column:
        """Return the sum rounded to cents, with ties away from zero, or null if there were no amounts."""
        return when(
            self.fraction.isNull() & self.outsized.isNull(),
            from_cents(self.whole_cents),
        ).otherwise(
            coalesce(
                F.round(self._exact(), 2).cast("double"), F.round(self._nearest(), 2)
            )
        )

    def mean(self, count: Column) -> Column:
        """Return the sum divided by ``count``, rounded as in ``amount``, or null if the count is 0."""
        return coalesce(
            rounded_mean(self._exact(), count),
            F.round(try_divide(self._nearest(), count), 2),
        )

    def _exact(self) -> Column:
        """Return the sum as a decimal, or null if it is too large to be accurate to the cent."""
        cents_part = self.whole_cents.try_cast("decimal(26,0)") * lit(_CENT)
        fraction = zeroifnull(self.fraction).try_cast("decimal(24,0)") * lit(
            _FRACTION_UNIT
        )
        return when(
            zeroifnull(self.outsized) == 0,
            cents_part.cast(_EXACT_DECIMAL_TYPE) + fraction.cast(_EXACT_DECIMAL_TYPE),
        )

    def _nearest(self) -> Column:
        in_range_total = zeroifnull(self.whole_cents) / 100 + zeroifnull(
            self.fraction
        ) * float(_FRACTION_UNIT)
        return in_range_total + zeroifnull(self.outsized)


def line_total(
    units_col: str = "unidades", price_col: str = "precio_unitario_gtq"
) -> Column:
    """Return the decimal product of units and a price of any precision, rounded half-up to cents."""
    units, price = col(units_col), col(price_col)
    price_cents = rint(price * 100)
    return coalesce(
        when(price_cents / 100 == price, units * price_cents / 100),
        F.round(units * price.try_cast("decimal(27,17)"), 2).cast("double"),
        F.round(units * price, 2),
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` to two decimal places, with ties away from zero, or null if the count is 0.

    The last digit is derived from the remainder to avoid double rounding: Spark's decimal division already
    rounds its result before ``round`` is applied.
    """
    total = total.cast(_EXACT_DECIMAL_TYPE)
    count = when(count > 0, count)
    modulus = count * lit(_CENT)
    remainder = total % modulus
    carry = (
        when(remainder * 2 >= modulus, 1)
        .when(remainder * -2 >= modulus, -1)
        .otherwise(0)
    )
    return ((total - remainder) / count + carry * lit(_CENT)).cast("double")
