"""Planned route steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.feeds import DEFAULT_ROUTE_STEPS


def route_step(origin: Column, destination: Column, steps: Column,
               default_steps: int = DEFAULT_ROUTE_STEPS) -> Column:
    """Equal per-step change ``(destination - origin) / steps`` on one axis, linear in degrees.

    A NULL step count uses ``default_steps``; zero or negative counts give NULL.
    """
    n = F.coalesce(steps, F.lit(default_steps))
    return F.when(n > 0, (destination - origin) / n)
