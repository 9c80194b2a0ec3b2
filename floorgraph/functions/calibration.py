"""Walking-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorgraph import config


def travel_time(length: Column, seconds: int = config.CALIBRATION_SECONDS,
                units: int = config.CALIBRATION_UNITS) -> Column:
    """Walking time in seconds of a length, ``length * seconds / units``.

    The product is formed on the exact integer (or double) length before the
    single division, so equal summed lengths always give equal times.
    """
    return (length * F.lit(seconds)).cast("double") / F.lit(float(units))


def integer_travel_time(length: Column, seconds: int = config.CALIBRATION_SECONDS,
                        units: int = config.CALIBRATION_UNITS) -> Column:
    """Whole seconds by integer division of the floored length; short edges take zero seconds."""
    return F.floor(length.cast("bigint") * F.lit(seconds) / F.lit(units)).cast("bigint")
