"""Calendar arithmetic on the ledger's integer ``step`` (one step per hour)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS_PER_DAY = 24


def day_of_step(step: Column) -> Column:
    """Simulated calendar day: steps 1-24 are day 1, 25-48 day 2, ..."""
    return (F.floor((step - 1) / STEPS_PER_DAY) + 1).cast("int")


def hour_of_cycle(step: Column) -> Column:
    """Position in the 24-step cycle: ``step % 24 + 1``."""
    return (step % STEPS_PER_DAY + 1).cast("int")


def day_bounds(day: int) -> tuple[int, int]:
    """Inclusive first and last step of a calendar day."""
    return STEPS_PER_DAY * (day - 1) + 1, STEPS_PER_DAY * day
