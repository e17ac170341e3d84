"""Column expressions shared by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of each city, the city being the text of a location before its
# first '-'.  Cities not listed get no local time.
CITY_TIME_ZONES: dict[str, str] = {
    "boston": "America/New_York",
    "singapore": "Asia/Singapore",
}



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_leaf(name: str | Column) -> Column:
    """Text after the last '.' of a dotted class name.

    'vehicle.bus.rigid' gives 'rigid', 'animal' gives 'animal', 'a.' gives ''
    and null stays null.
    """
    return F.substring_index(_col(name), ".", -1)


def location_city(location: str | Column) -> Column:
    """Text of a location before its first '-', or the whole location."""
    return F.substring_index(_col(location), "-", 1)


def location_zone(location: str | Column) -> Column:
    """Second '-'-separated part of a location; null when there is none."""
    return F.get(F.split(_col(location), "-"), 1)


def micros_to_timestamp(micros: str | Column) -> Column:
    """Epoch microseconds (UTC) to a timestamp instant, exact to the microsecond."""
    return F.timestamp_micros(_col(micros))


def int_key(text: str | Column) -> Column:
    """Text to an integer, null when empty, null or not a whole number."""
    return _col(text).try_cast("int")


def city_time_zone(location: str | Column, zones: dict[str, str] | None = None) -> Column:
    """Time zone name of a location's city, or null for an unknown city."""
    zones = CITY_TIME_ZONES if zones is None else zones
    city = location_city(location)
    expr = None
    for name, zone in zones.items():
        expr = (F.when(city == name, F.lit(zone)) if expr is None
                else expr.when(city == name, F.lit(zone)))
    return expr if expr is not None else F.lit(None).cast("string")


def local_wall_clock(ts: str | Column, zone: Column) -> Column:
    """Wall-clock time (``timestamp_ntz``) of an instant in a time zone.

    The instant is taken apart through its epoch microseconds, so the result
    does not depend on the session time zone.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall)


def local_hour(ts: str | Column, location: str | Column,
               zones: dict[str, str] | None = None) -> Column:
    """Hour 0-23 of an instant on the clock of the location's city."""
    return F.hour(local_wall_clock(ts, city_time_zone(location, zones)))


def local_date(ts: str | Column, location: str | Column,
               zones: dict[str, str] | None = None) -> Column:
    """Calendar date of an instant on the clock of the location's city."""
    return F.to_date(local_wall_clock(ts, city_time_zone(location, zones)))


def words(text: str | Column) -> Column:
    """Lower-cased words of a text: runs of Unicode letters or digits.

    Null text gives null; an empty or blank text gives an empty array.
    """
    pieces = F.split(_col(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(pieces, lambda w: w != ""), F.lower)


def json_array_text(values: str | Column) -> Column:
    """Compact JSON text of an array: '[1.5,2.0]'; null stays null."""
    return F.to_json(_col(values))


def json_array_values(text: str | Column, element: str = "double") -> Column:
    """JSON array text back to an array column (the inverse of :func:`json_array_text`)."""
    return F.from_json(_col(text), f"array<{element}>")
