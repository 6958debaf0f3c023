"""Split amounts into parts whose totals can be added and subtracted without floating-point drift.

Window sums are differences of running totals. With plain doubles, rounding error from a card's entire
history would leak into each window, and the result would depend on batch and slice boundaries. Whole
cents sum exactly (up to 9e13 currency units). Fractional cents and extremely large amounts are summed
separately, so that they cannot affect the precision of the cents total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2

from cardsift.functions.numbers import sql_literal

AMOUNT_PARTS = ("amount_count", "amount_cents", "amount_subcents", "outsized_amount")

_LARGE_AMOUNT_THRESHOLD = 1e9
_REMAINDER_EXPR = "(amount_subcents + outsized_amount)"
# Digits of this bit width sum exactly over eight billion rows.
_DIGIT_BITS = 20


def split_amount(column: str = "amount") -> dict[str, Column]:
    """Split a finite amount into the ``AMOUNT_PARTS`` columns; all are 0 for a null amount."""
    amount = f"`{column}`"
    is_regular = f"abs({amount}) < {_LARGE_AMOUNT_THRESHOLD}D"
    is_large = f"abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}D"
    return {
        "amount_count": expr(f"if({amount} IS NULL, 0L, 1L)"),
        "amount_cents": expr(f"if({is_regular}, rint({amount} * 100), 0)"),
        "amount_subcents": expr(
            f"if({is_regular}, {amount} - rint({amount} * 100) / 100, 0)"
        ),
        "outsized_amount": expr(f"if({is_large}, {amount}, 0)"),
    }


def sum_amount_parts() -> list[Column]:
    """Return a sum aggregate for each of ``AMOUNT_PARTS``, preserving the column names."""
    return [F.sum(part).alias(part) for part in AMOUNT_PARTS]


def total_amount() -> Column:
    """Compute the total amount from the summed parts; 0 if there were no amounts."""
    return expr(f"amount_cents / 100 + {_REMAINDER_EXPR}")


def mean_amount() -> Column:
    """Compute the mean amount from the summed parts; null if there were no amounts."""
    return expr(
        f"try_divide(amount_cents, amount_count * 100) + try_divide({_REMAINDER_EXPR}, amount_count)"
    )


@dataclass(frozen=True)
class RunningAmounts:
    """Splits amounts into parts whose running totals can be subtracted without losing precision.

    In a single total of all large amounts, a huge value would permanently absorb a smaller one through rounding.
    They are therefore split into base ``2**_DIGIT_BITS`` digits, with one total per position in ``places``. Only
    positions needed for the data are tracked; clean data needs none.
    """

    places: tuple[int, ...]

    @classmethod
    def fitted_to(cls, payments: DataFrame) -> RunningAmounts:
        """Find the digit positions needed. Parquet statistics let the scan skip row groups without large amounts."""
        large_payments = payments.filter(
            (col("amount") >= _LARGE_AMOUNT_THRESHOLD)
            | (col("amount") <= -_LARGE_AMOUNT_THRESHOLD)
        )
        leading_places = (
            large_payments.select(floor(log2(F.abs("amount")) / _DIGIT_BITS))
            .distinct()
            .collect()
        )
        places = {
            place
            for (leading,) in leading_places
            for place in range(leading - 3, leading + 2)
        }
        return cls(
            tuple(
                sorted(
                    (place for place in places if _DIGIT_BITS * place < 1024),
                    reverse=True,
                )
            )
        )

    def parts(self) -> dict[str, Column]:
        parts = split_amount()
        del parts["outsized_amount"]
        for name, unit in self._units().items():
            digit = f"(amount % ({unit} * {2**_DIGIT_BITS}) - amount % {unit}) / {unit}"
            parts[name] = expr(
                f"if(abs(amount) >= {_LARGE_AMOUNT_THRESHOLD}D, {digit}, 0)"
            )
        return parts

    def mean(self) -> Column:
        """Compute the mean amount from the summed parts; null if there were no amounts."""
        digit_terms = (
            f"try_divide({name}, amount_count) * {unit} + "
            for name, unit in self._units().items()
        )
        regular_terms = "try_divide(amount_cents, amount_count * 100) + try_divide(amount_subcents, amount_count)"
        return expr("".join(digit_terms) + regular_terms)

    def _units(self) -> dict[str, str]:
        return {
            f"amount_digit_{n}": sql_literal(2.0 ** (_DIGIT_BITS * place))
            for n, place in enumerate(self.places)
        }
