"""Spark jobs that measure, rank and cluster how a city's neighbourhoods (zones) change."""

from zonetide.study import BoundingBox, Study

__all__ = ["BoundingBox", "Study"]
