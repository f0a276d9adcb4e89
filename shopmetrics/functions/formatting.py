"""Display strings for metrics: percentages, p-values and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column | str, places: int) -> Column:
    """value rounded half away from zero, printed with exactly ``places`` decimals.

    No thousands separators, and no minus sign on a result that rounds to zero.
    NULL stays NULL.
    """
    value = F.col(value) if isinstance(value, str) else value
    rounded = F.round(value.cast("double"), places)
    rounded = F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{places}f", rounded))


def percent(value: Column | str, places: int = 2) -> Column:
    """A ratio as a percentage, e.g. -0.032993 gives '-3.30%'."""
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(fixed(value.cast("double") * 100, places), F.lit("%"))


def dollars(value: Column | str) -> Column:
    """Money with two decimals and a leading dollar sign."""
    return F.concat(F.lit("$"), fixed(value, 2))
