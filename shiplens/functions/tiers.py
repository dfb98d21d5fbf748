"""Account tenure tiers and the new-tier flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels and the month thresholds that separate them.
TIER_1, TIER_2, TIER_3, NO_TIER = "Tier 1", "Tier 2", "Tier 3", "No Tier Assigned"
NEW_TIER_2, NEW_TIER_3, NO_CHANGE = "New Tier 2 Status", "New Tier 3 Status", "No Status Change"
TIER_2_START, TIER_2_END, TIER_3_START = 13, 24, 25


def _clean(months: Column) -> Column:
    # NaN compares greater than every number in Spark, so turn it into null first.
    return F.when(~F.isnan(months), months)


def tenure_tier(months: Column) -> Column:
    """``<= 12`` Tier 1 (zero and negatives too), 13..24 Tier 2, ``>= 25`` Tier 3, else no tier."""
    m = _clean(months)
    return (
        F.when(m <= TIER_2_START - 1, TIER_1)
        .when((m >= TIER_2_START) & (m <= TIER_2_END), TIER_2)
        .when(m >= TIER_3_START, TIER_3)
        .otherwise(NO_TIER)
    )


def tier_change_flag(months: Column) -> Column:
    """Exactly 13 months: new Tier 2; exactly 25: new Tier 3; anything else: no change."""
    m = _clean(months)
    return F.when(m == TIER_2_START, NEW_TIER_2).when(m == TIER_3_START, NEW_TIER_3).otherwise(NO_CHANGE)
