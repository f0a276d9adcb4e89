"""Membership flags for regulated products and restricted states.

Text compares exactly: case and surrounding spaces count, and a NULL value
is never a member.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product types that need a licensed-dealer transfer.
REGULATED_TYPES = ("handgun", "rifle")
# States whose rules cut cart and purchase rates.
RESTRICTED_STATES = ("CA", "WA", "NY")


def is_member(value: Column | str, members: tuple[str, ...]) -> Column:
    """True when value equals one of members exactly, false otherwise (NULL included)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.isin(*members), F.lit(False))


def is_regulated(product_type: Column | str = "product_type") -> Column:
    return is_member(product_type, REGULATED_TYPES)


def is_restricted(state: Column | str = "state") -> Column:
    return is_member(state, RESTRICTED_STATES)
