"""Rounding rules and exact money arithmetic.

Two rounding rules are in use and must not be mixed up:

* money is counted in whole units of 10^-10, summed exactly and rounded half away from zero
  (``round``), so prices may have up to ten decimals and eighteen integer digits;
* score statistics are doubles rounded half to even on the scaled value, ``rint(x * 10^n) / 10^n``
  (not ``bround``, which rounds the shortest decimal text of the double and so turns 1.015 into
  1.02 where the double is really 1.01499...).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact types for unit prices and for quantities, which may be any bigint.
PRICE_TYPE = "decimal(28,10)"
QUANTITY_TYPE = "decimal(19,0)"
MONEY_DECIMALS = 10


def round_half_even(col: Column, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals; null and NaN stay null."""
    c = F.when(~F.isnan(col), col)
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Exact ``quantity * unit_price`` in units of 10^-10.

    Whole units keep the product exact: Spark would cut decimals to make room for integer digits.
    """
    units = (unit_price.cast(PRICE_TYPE) * F.lit(Decimal(10**MONEY_DECIMALS))).cast("decimal(28,0)")
    return quantity.cast("decimal(28,0)") * units


def round_money(amount: Column, places: int) -> Column:
    """Round an amount of :func:`line_amount` half away from zero; it stays in units."""
    return F.round(amount, places - MONEY_DECIMALS)


def money(total: Column, places: int) -> Column:
    """Round a sum of :func:`line_amount` half away from zero and return it as a double."""
    return (round_money(total, places) / F.lit(Decimal(10**MONEY_DECIMALS))).cast("double")
