"""Article trend metrics: percent growth and trend score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum previous-day views for percent growth to be meaningful.
MIN_PREVIOUS_VIEWS = 500


def growth_percent(
    views: Column, previous: Column, min_previous: int = MIN_PREVIOUS_VIEWS
) -> Column:
    """Compute the percent change in views. Return 0, never null, for new, low-traffic or zero-view articles."""
    is_eligible = (previous >= max(min_previous, 1)) & (views > 0)
    return F.when(is_eligible, (views - previous) / previous * 100).otherwise(0.0)


def trend_score(views: Column, previous: Column) -> Column:
    """Compute the change in views weighted by ``ln(1 + views)``, to reflect both growth and volume.

    Return null if either input is null or ``views`` is negative.
    """
    return F.when(views >= 0, (views - previous) * F.log1p(views) + 0.0)


def build_trend_columns() -> dict[str, Column]:
    """Build the ``abs_change`` (signed) and ``trend_score`` columns from ``daily_views`` and ``prev_day_views``."""
    views = F.col("daily_views")
    previous = F.col("prev_day_views")
    return {"abs_change": views - previous, "trend_score": trend_score(views, previous)}
