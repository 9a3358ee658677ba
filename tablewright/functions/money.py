"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL = "decimal(38,2)"


def line_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Compute a line item total, rounded to cents with HALF_UP. A null discount counts as 0."""
    return F.round(quantity * unit_price * (1 - coalesce(discount, lit(0))), 2)


def money_sum(amount: Column | str) -> Column:
    """Sum decimal amounts as ``decimal(38,2)``, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)
