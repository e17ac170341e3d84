"""Column functions and silver builders on edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivelake.functions import columns as C
from drivelake.plans import silver as S
from drivelake.sources import tables as TB


def test_category_leaf(spark):
    df = spark.createDataFrame([("vehicle.bus.rigid",), ("animal",), ("a.",), (None,)], "n string")
    assert [r[0] for r in df.select(C.category_leaf("n")).collect()] == [
        "rigid", "animal", "", None]


def test_city_and_zone(spark):
    df = spark.createDataFrame([("boston-seaport",), ("depot",), ("a-b-c",), (None,)], "l string")
    rows = df.select(C.location_city("l"), C.location_zone("l")).collect()
    assert [tuple(r) for r in rows] == [("boston", "seaport"), ("depot", None), ("a", "b"),
                                        (None, None)]


def test_local_hour_follows_daylight_saving_in_any_session_zone(spark):
    micros = [int(dt.datetime(2018, 7, 24, tzinfo=dt.timezone.utc).timestamp() * 1e6),
              int(dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)]
    df = spark.createDataFrame([(m, "boston-seaport") for m in micros] + [(micros[0], "depot")],
                               "us bigint, location string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            hours = [r[0] for r in df.select(
                C.local_hour(C.micros_to_timestamp("us"), "location")).collect()]
            assert hours == [20, 19, None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_micros_never_read_as_seconds(spark):
    df = spark.createDataFrame([(1532402927600000,)], "us bigint")
    us = df.select(F.unix_micros(C.micros_to_timestamp("us"))).first()[0]
    assert us == 1532402927600000


def test_int_key(spark):
    df = spark.createDataFrame([("4",), ("",), (None,), ("x",)], "t string")
    assert [r[0] for r in df.select(C.int_key("t")).collect()] == [4, None, None, None]


def test_words_are_unicode_and_lower_case(spark):
    df = spark.createDataFrame([("  Night, RAIN café-x ",), (None,)], "d string")
    assert [r[0] for r in df.select(C.words("d")).collect()] == [
        ["night", "rain", "café", "x"], None]


def test_visibility_bounds_follow_the_label_not_the_row_order(spark):
    rows = [("d4", "4", "v80-100"), ("d1", "1", "v0-40"), ("d3", "3", "v60-80"),
            ("d2", "2", "v40-60"), ("d5", "5", "v100-120")]
    out = {r.uid: (r.lower_visibility, r.higher_visibility)
           for r in S.silver_visibility(spark.createDataFrame(rows, TB.VISIBILITY)).collect()}
    assert out == {1: (0, 40), 2: (40, 60), 3: (60, 80), 4: (80, 100), 5: (100, 120)}


def test_unparsed_label_takes_band_by_rank(spark):
    rows = [("a", "2", "partly"), ("b", "1", "v0-40"), ("c", "7", "odd"), ("d", "3", "x"),
            ("e", "4", "y")]
    out = {r.uid: (r.lower_visibility, r.higher_visibility)
           for r in S.silver_visibility(spark.createDataFrame(rows, TB.VISIBILITY)).collect()}
    assert out == {1: (0, 40), 2: (40, 60), 3: (60, 80), 4: (80, 100), 7: (None, None)}


def test_union_keeps_repeats(spark):
    a = spark.createDataFrame([("t", "x")], "token string, v string")
    assert S.union_splits(a, a, a).count() == 3


def test_name_preset_and_casts(spark):
    df = spark.createDataFrame([(1, "4", True)], "lower_visibility int, uid string, x boolean")
    renamed = S.with_pandas_names(df, "visibility")
    assert renamed.columns == ["level_low", "uid", "x"]
    cast = S.cast_columns(renamed, {"uid": "int", "missing": "int"})
    assert dict(cast.dtypes)["uid"] == "int"
    lenient = S.cast_columns(spark.createDataFrame([("x",)], "uid string"), {"uid": "int"},
                             lenient=True)
    assert lenient.first()[0] is None
