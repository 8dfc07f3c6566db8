"""Report flag texts in the business's language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes / no flag texts printed by the reports.
YES = "Да"
NO = "Нет"
# Stock-cover texts: "undefined" when nothing sold, and the "days" suffix.
UNDEFINED = "не определено"
DAYS_SUFFIX = " дн."


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit(YES)).otherwise(F.lit(NO))
