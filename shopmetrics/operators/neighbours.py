"""Each row's predecessor in time among the rows of one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``previous``, a struct of ``values`` of the row before, NULL for a key's first row.

    ``order`` starts with a timestamp that is never NULL and tells all rows of a
    key apart. Rows are compared within a day, and days by their last rows. So
    the rows of a very busy key are sorted in as many tasks as it has days.
    """
    day = F.to_date(order[0]).alias("_day")
    dated = rows.select("*", day)
    last = dated.groupBy(key, "_day").agg(F.max(F.struct(*order, F.struct(*values).alias("_values")))["_values"].alias("_last"))
    before = last.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_before"))
    within = Window.partitionBy(key, "_day").orderBy(*order)
    return (
        dated.join(before, [key, "_day"])
        .withColumn("previous", F.coalesce(F.lag(F.struct(*values)).over(within), F.col("_before")))
        .drop("_day", "_before")
    )
