"""Exact decimal money arithmetic.

Two rounding modes are in use and are kept apart on purpose: reports round
ties away from zero (``cents``), while derived prices and totals round ties to
even (``cents_even``). Sums stay unrounded until the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(col: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Cast to ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(precision, scale))


def cents(col: Column | str, precision: int = 38) -> Column:
    """Round to cents, ties away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(DecimalType(precision, 2))


def cents_even(col: Column | str, precision: int = 38) -> Column:
    """Round to cents, ties to even."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 2).cast(DecimalType(precision, 2))


def qty(col: Column | str, precision: int = 38) -> Column:
    """Quantities keep three decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(precision, 3))


def zero(scale: int = 2, precision: int = 38) -> Column:
    return F.lit(0).cast(DecimalType(precision, scale))


def or_zero(col: Column | str, scale: int = 2, precision: int = 38) -> Column:
    """``COALESCE(x, 0)`` at a fixed decimal type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast(DecimalType(precision, scale)), zero(scale, precision))


def amount(quantity: Column | str, price: Column | str) -> Column:
    """Line value ``quantity x price``; a NULL price gives NULL, which sums skip."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p
