"""Hourly weather archive: flatten the responses and build the hour lookup.

An archive response holds four parallel hourly arrays (time, snowfall,
precipitation, weather code). Entries pair up by position and stop at the
shortest array. The lookup maps each local hour ``YYYY-MM-DDTHH`` to 'snow',
'rain' or 'clear'; where fetches overlap, the latest fetch wins, and within
one fetch the last entry for an hour wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.context import weather_category


def flatten_archive(archive: DataFrame) -> DataFrame:
    """One row per (fetch, position) up to the shortest hourly array.

    A null array counts as empty. Values are kept as given, nulls included.
    """
    h = F.col("hourly")
    arrays = [h["time"], h["snowfall"], h["precipitation"], h["weather_code"]]
    shortest = F.least(*[F.coalesce(F.size(a), F.lit(0)) for a in arrays])
    zipped = F.arrays_zip(*[F.coalesce(a, F.array().cast(a_type)) for a, a_type in zip(
        arrays, ["array<string>", "array<double>", "array<double>", "array<int>"])])
    entries = archive.select(
        "fetch_id", "fetched_at",
        F.slice(zipped, 1, shortest).alias("_entries"),
    )
    return entries.select(
        "fetch_id", "fetched_at", F.posexplode("_entries").alias("pos", "_e")
    ).select(
        "fetch_id",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        F.col("_e.0").alias("hour_text"),
        F.col("_e.1").alias("snowfall"),
        F.col("_e.2").alias("precipitation"),
        F.col("_e.3").alias("weather_code"),
    )


def weather_lookup(archive: DataFrame) -> DataFrame:
    """Hour key to category, with the fetch that supplied the winning entry."""
    flat = flatten_archive(archive).where(F.col("hour_text").isNotNull())
    entries = flat.select(
        F.substring("hour_text", 1, 13).alias("hour_key"),
        weather_category(F.col("snowfall"), F.col("precipitation"), F.col("weather_code")).alias("category"),
        "fetch_id", "fetched_at", "pos",
    )
    winner = F.max_by(F.struct("category", "fetch_id"), F.struct("fetched_at", "fetch_id", "pos"))
    return entries.groupBy("hour_key").agg(winner.alias("_w")).select(
        "hour_key", F.col("_w.category").alias("category"), F.col("_w.fetch_id").alias("fetch_id")
    )


def write_lookup(lookup: DataFrame, path: str) -> None:
    """Replace the stored hour lookup with ``lookup``."""
    lookup.write.mode("overwrite").parquet(path)
