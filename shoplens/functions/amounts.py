"""Money texts. The export writes a decimal comma ('155,2'); the original reports read amounts
as plain dot-decimal numbers, which turns every comma amount into a missing value. Both readings
are kept: ``plain_amount`` reproduces the reports, ``comma_amount`` honours the comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import MONEY_TYPE

PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def plain_amount(col: Column) -> Column:
    """Optional sign, digits, optional dot and digits to decimal(18,3); else null."""
    return F.when(col.rlike(PLAIN_NUMBER_PATTERN), col.try_cast(MONEY_TYPE))


def comma_amount(col: Column) -> Column:
    """The same after every ',' is read as '.', so '93,261' is 93.261."""
    return plain_amount(F.replace(col, F.lit(","), F.lit(".")))
