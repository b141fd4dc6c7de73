"""Order dates are free text; only an exact ``yyyy-MM-dd`` calendar date counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_day(c="order_date") -> Column:
    """The order date as a DATE when it is exactly yyyy-MM-dd and a real day, else null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(ISO_DATE_PATTERN), F.try_to_date(x, "yyyy-MM-dd"))


SQL_ISO_DAY = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN TRY_CAST(order_date AS DATE) END")
