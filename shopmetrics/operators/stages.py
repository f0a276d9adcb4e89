"""Counting distinct sessions that reach each funnel stage.

Several ``count(DISTINCT CASE WHEN ...)`` columns make Spark copy every row
once per count (an ``Expand``). Instead the rows are first reduced to one row
per group and session with one boolean per stage (``bool_or``), then counted
with ``count_if``. Both steps aggregate partially before shuffling, so a hot
product or day is spread over many tasks by its sessions, and the plan needs
no ``Expand``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event types of the three-stage funnel.
BASIC_STAGES = {"views": "view_product", "adds": "add_to_cart", "purchases": "purchase"}
# Event types of the four-stage funnel, with the licensing step.
FOUR_STAGES = {
    "views": "view_product",
    "adds": "add_to_cart",
    "ffl": "ffl_submitted",
    "purchases": "purchase",
}


def stage_conditions(stages: Mapping[str, str], event_type: str = "event_type") -> dict[str, Column]:
    """One exact-match condition per stage: {output name: event_type == value}."""
    return {name: F.col(event_type) == F.lit(value) for name, value in stages.items()}


def session_stage_flags(
    df: DataFrame,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    session: str = "session_id",
) -> DataFrame:
    """One row per (by..., session) with a boolean per stage: did any row match."""
    return df.groupBy(*by, session).agg(
        *[F.coalesce(F.bool_or(cond), F.lit(False)).alias(name) for name, cond in conditions.items()]
    )


def count_flagged_sessions(
    flags: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    session: str = "session_id",
) -> DataFrame:
    """Sessions with each flag set, per group; NULL sessions never count.

    Groups whose sessions are all NULL still appear, with zeros. With no
    groups the result is exactly one row, zeros on empty input.
    """
    known = F.col(session).isNotNull()
    return flags.groupBy(*by).agg(*[F.count_if(known & F.col(n)).cast("bigint").alias(n) for n in names])


def distinct_sessions_per_stage(
    df: DataFrame,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    session: str = "session_id",
) -> DataFrame:
    """Distinct non-null sessions per stage condition, per group of ``by``."""
    flags = session_stage_flags(df, conditions, by, session)
    return count_flagged_sessions(flags, list(conditions), by, session)
