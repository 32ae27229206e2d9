"""The air-quality index and its bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weight of a day at each level, from bonne (1) to extremement_mauvaise (6).
LEVEL_WEIGHTS = (1.5, 3.0, 4.0, 4.0, 5.0, 5.0)
BEST_LEVEL, WORST_LEVEL = 1, len(LEVEL_WEIGHTS)
FIRST_BAD_LEVEL = 4

# The inclusive upper bound and published name of each band.
BANDS = ((2.0, "Bon"), (3.0, "Moyen"), (4.0, "Dégradé"), (float("inf"), "Mauvais"))
UNKNOWN_BAND = "Inconnu"


def weighted_index(
    day_counts: Sequence[Column], weights: Sequence[float] = LEVEL_WEIGHTS
) -> Column:
    """Average the level weights over all counted days. Null counts are treated as 0; zero total days yields null."""
    days = [F.coalesce(count.cast("double"), F.lit(0.0)) for count in day_counts]
    return F.try_divide(
        sum(count * weight for count, weight in zip(days, weights, strict=True)),
        sum(days),
    )


def level_weight(level: Column, weights: Sequence[float] = LEVEL_WEIGHTS) -> Column:
    """Look up the daily weight for a level from 1 to 6."""
    return F.get(F.lit(list(weights)), level - 1)


def quality_band(index: Column, bands: Sequence[tuple[float, str]] = BANDS) -> Column:
    """Map an air-quality index to its band name."""
    band = F.when(index.isNull(), UNKNOWN_BAND)
    for upper_bound, name in bands:
        band = band.when(index <= upper_bound, name)
    return band
