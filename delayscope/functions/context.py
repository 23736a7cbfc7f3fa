"""Context rules: weather category of an hour, rush hour and the risk weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather codes that mean snow, and those that mean rain or drizzle.
SNOW_CODES = [71, 73, 75, 77, 85, 86]
RAIN_CODES = [51, 53, 55, 61, 63, 65, 80, 81, 82, 95]

# Local hours counted as rush hour.
RUSH_HOURS = [7, 8, 9, 16, 17, 18]


def weather_category(snowfall: Column, precipitation: Column, code: Column) -> Column:
    """'snow', 'rain' or 'clear' for one hour; missing readings count as 0."""
    snow = F.coalesce(snowfall, F.lit(0.0))
    rain = F.coalesce(precipitation, F.lit(0.0))
    c = F.coalesce(code, F.lit(0))
    return (
        F.when((snow > 0) | c.isin(SNOW_CODES), F.lit("snow"))
        .when((rain > 0) | c.isin(RAIN_CODES), F.lit("rain"))
        .otherwise(F.lit("clear"))
    )


def is_rush_hour(ts: Column) -> Column:
    """True when the wall-clock hour is a rush hour; null for a null time."""
    return F.hour(ts).isin(RUSH_HOURS)


@dataclass(frozen=True)
class RiskWeights:
    """Multiplicative weights of the expected anomaly rate of an event."""

    watch_base: float = 0.08
    other_base: float = 0.02
    rush: float = 2.0
    snow: float = 2.0
    rain: float = 1.4
    event_day: float = 1.6
    cap: float = 0.9


def risk_score(on_watch: Column, rush: Column, weather: Column, event: Column,
               weights: RiskWeights = RiskWeights()) -> Column:
    """Expected anomaly rate: base x rush x weather x event day, capped."""
    base = F.when(on_watch, F.lit(weights.watch_base)).otherwise(F.lit(weights.other_base))
    r = F.when(rush, F.lit(weights.rush)).otherwise(F.lit(1.0))
    w = (
        F.when(weather == "snow", F.lit(weights.snow))
        .when(weather == "rain", F.lit(weights.rain))
        .otherwise(F.lit(1.0))
    )
    e = F.when(event.isNotNull(), F.lit(weights.event_day)).otherwise(F.lit(1.0))
    return F.least(F.lit(weights.cap), base * r * w * e)
