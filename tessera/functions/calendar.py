"""Calendar names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, for month numbers 1 to 12.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]
INVALID_MONTH = "Invalid month"


def month_name(month: str | Column) -> Column:
    """English name of a month number; 'Invalid month' for numbers outside 1..12; null stays null."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.isNull(), F.lit(None)).when((m >= 1) & (m <= 12), F.element_at(names, m.cast("int"))) \
        .otherwise(F.lit(INVALID_MONTH))
