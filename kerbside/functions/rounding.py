"""Rounding rules for stored metrics. Neither ``round`` nor ``bround`` reproduces them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``; 0 unless ``whole`` is positive."""
    return F.when(whole > 0, 100.0 * part / whole).otherwise(0.0)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Compute a percentage in doubles and round half to even at one decimal. 1 of 16 gives 6.2."""
    return F.rint(F.try_divide(part, whole) * 100 * 10) / 10


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary ``value`` to one decimal, half to even, like Python's ``round``.

    The double nearest 0.15 lies just below it and must round to 0.1, but multiplying it by ten
    gives exactly 1.5. Since 10x is the sum of two exact products, 8x + 2x, Dekker's Fast2Sum
    recovers the multiplication's rounding error, which breaks the apparent tie.
    """
    scaled = value * 10
    nearest = F.rint(scaled)
    rounding_error = value * 2 - (scaled - value * 8)
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (rounding_error != 0)
    return (
        # From 2**49 up, doubles are more than a tenth apart and rounding changes nothing.
        F.when(F.abs(value) >= 2.0**49, value)
        .when(is_false_tie, (scaled + F.signum(rounding_error) / 2) / 10)
        .otherwise(nearest / 10)
    )
