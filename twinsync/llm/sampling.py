"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """The `most` rows whose ids have the lowest hashes; all rows, if fewer.

    The last hash to take is found first. Otherwise each task would pass on
    `most` whole rows of its own, which grows with the number of tasks.
    """
    place = F.xxhash64(id_column)
    last = rows.select(place.alias("place")).orderBy("place").limit(most).agg(F.max("place")).first()[0]
    return rows.where(place <= F.lit(last)).orderBy(place, id_column).limit(most)
