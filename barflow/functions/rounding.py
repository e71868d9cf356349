"""Decimal rounding of doubles that does not depend on summation order.

Price averages often fall exactly on a rounding tie, where the last bit of a floating-point sum
would decide the result. Prices are therefore first scaled to fixed-point *units* (millionths). A price
with up to six decimal places is an integer number of units, and doubles add integers exactly.

Non-integer unit values, such as the mean of three versions or a standard deviation, carry
floating-point error. A result within that error of a tie is treated as a tie. Unlike a decimal
type, this cannot overflow and uses only primitive arithmetic in generated code.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_PLACES = 6
VOLUME_PLACES = 2

# Error tolerance relative to the magnitude of the operands: the last three bits of a double.
_RELATIVE_ERROR = 2.0**-49
# Smaller than the gap between a tie and any other mean of 200 integer unit values.
_MAX_TOLERANCE = 1e-5
# Doubles at or above this magnitude have no fractional part to round.
_FLOAT_INTEGER_THRESHOLD = 2.0**52


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, because Spark compares NaN as greater than every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def to_units(value: Column, places: int = PRICE_PLACES) -> Column:
    """Scale ``value`` by ``10**places``, giving an exact integer if it has at most that many decimal places."""
    scale = 10.0**places
    scaled = value * scale
    rounded = F.rint(scaled)
    return F.when(rounded / scale == value, rounded).otherwise(scaled)


def from_units(units: Column, places: int = PRICE_PLACES) -> Column:
    """Convert units back to the original scale; the inverse of :func:`to_units`."""
    return units / 10.0**places


def round_units(
    units: Column,
    places: int,
    unit_places: int = PRICE_PLACES,
    operands: Column | None = None,
) -> Column:
    """Convert ``units`` to the original scale and round half away from zero to ``places`` decimal places.

    ``operands`` is the magnitude of the inputs that produced ``units``. Pass it when a subtraction
    makes the result much smaller than its inputs (cancellation), because the error is relative to them.
    """
    step = 10.0 ** (unit_places - places)
    magnitude = F.abs(units) / step
    tolerance = (magnitude if operands is None else operands / step) * _RELATIVE_ERROR
    nearest = F.floor(magnitude + (0.5 + F.least(tolerance, F.lit(_MAX_TOLERANCE))))
    rounded = F.when(magnitude < _FLOAT_INTEGER_THRESHOLD, nearest).otherwise(magnitude)
    return F.signum(units) * rounded / 10.0**places + 0.0


def round_array(units: np.ndarray) -> np.ndarray:
    """Round an array to integer units using the same rule as :func:`round_units`."""
    magnitude = np.abs(units)
    return (
        np.copysign(
            np.floor(
                magnitude
                + (0.5 + np.minimum(magnitude * _RELATIVE_ERROR, _MAX_TOLERANCE))
            ),
            units,
        )
        + 0.0
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round like ``bround``, but convert to decimal only for the few values near a tie."""
    scale = 10.0**places
    rounded = F.rint(value * scale)
    is_unambiguous = (
        F.abs(value * scale - rounded) + F.abs(rounded) * _RELATIVE_ERROR
        < 0.5 - _MAX_TOLERANCE
    )
    return F.when(is_unambiguous, rounded / scale + 0.0).otherwise(
        F.bround(value, places)
    )


def subtract_with_tolerance(left: Column, right: Column) -> Column:
    """Return ``left - right``, or exactly zero if they differ only by floating-point error."""
    delta = left - right
    return F.when(F.abs(delta) < F.abs(left) * _RELATIVE_ERROR, 0.0).otherwise(delta)


def format_decimal(value: Column, places: int) -> Column:
    """Format a number with fixed decimal places instead of scientific notation. Nulls are preserved."""
    return F.coalesce(
        value.try_cast(f"decimal(38,{places})").cast("string"), value.cast("string")
    )
