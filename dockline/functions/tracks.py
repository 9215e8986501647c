"""Column functions that derive chart track features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this energy a track is "High Energy"; above this loudness it is "Loud".
ENERGY_THRESHOLD = 0.5
LOUDNESS_THRESHOLD = 0.5

# The three classes, in the order they are tested.
HIGH_ENERGY, LOUD, CLASSICAL = "High Energy", "Loud", "Classical"


def energy_class(energy: Column, loudness: Column) -> Column:
    """``High Energy`` above the energy threshold, else ``Loud``, else ``Classical``.

    A comparison with null is false, so nulls fall through and the class is
    never null.  NaN compares greater than every number.
    """
    return (
        F.when(energy > F.lit(ENERGY_THRESHOLD), F.lit(HIGH_ENERGY))
        .when(loudness > F.lit(LOUDNESS_THRESHOLD), F.lit(LOUD))
        .otherwise(F.lit(CLASSICAL))
    )


def track_weight(loudness: Column, energy: Column) -> Column:
    """Loudness plus energy, as FLOAT, when both are present; else null."""
    return F.when(loudness.isNotNull() & energy.isNotNull(), (loudness + energy).cast("float"))


def lower_title(title: Column) -> Column:
    """The title lower-cased with the Unicode mapping; nothing else changes."""
    return F.lower(title)
