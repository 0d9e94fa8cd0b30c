"""Lag features from a player's previous seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, struct


def with_lagged_seasons(
    seasons: DataFrame, player_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``one_back`` and ``two_back`` structs with ``columns`` from one and two seasons earlier; null if missing.

    ``seasons`` must have one row per player and season.
    """
    window = Window.partitionBy(player_key).orderBy("season")
    record = struct(*columns)
    lags = {"one_back": 1, "two_back": 2}
    return seasons.withColumns(
        {
            name: first(record).over(window.rangeBetween(-lag, -lag))
            for name, lag in lags.items()
        }
    )
