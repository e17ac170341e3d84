"""Scene selection, resampled ranks, numbering and repair against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drivelake import jobs
from drivelake.operators.cover import greedy_cover
from drivelake.plans import planning as PL
from drivelake.plans import quality as QC
from drivelake.sources import tables as TB
from drivelake.sources.lake import read_table


def plain_cover(shows: list[tuple[str, str | None]]) -> list[tuple[int, str, int]]:
    held: dict[str, set] = {}
    for group, item in shows:
        held.setdefault(group, set()).add(item)
    seen, picks = set(), []
    while True:
        best = min(held, key=lambda g: (-len(held[g] - seen), g), default=None)
        if best is None or not held[best] - seen:
            return picks
        picks.append((len(picks) + 1, best, len(held[best] - seen)))
        seen |= held[best]


@pytest.mark.parametrize("fetched", [1, 3, 64])
@pytest.mark.parametrize("seed", [1, 2])
def test_cover_equals_the_greedy_loop(spark, fetched, seed):
    draw = random.Random(seed)
    # few items and small sets, so that ties are common
    shows = [(f"g{draw.randrange(40):02d}", draw.choice([None, *"abcdefghijklmnopqrst"]))
             for _ in range(150)]
    rows = spark.createDataFrame([(g, (i, 1)) for g, i in shows + shows[:20]],
                                 "g string, i struct<name: string, n: int>")
    out = greedy_cover(rows, "g", "i", fetched).collect()
    expected = plain_cover(shows)
    assert [tuple(r)[:3] for r in out] == expected
    shares = np.cumsum([n for _, _, n in expected]) / len({i for _, i in shows})
    assert [r["covered_share"] for r in out] == shares.tolist() and shares[-1] == 1.0
    assert greedy_cover(rows.limit(0), "g", "i").collect() == []


def test_selected_scenes_show_every_situation(spark, sf001):
    g = jobs._gold(spark, sf001)
    situations = g.detections.select("sample_token", *PL.SITUATION).distinct().collect()
    scenes: dict[str, set[str]] = {}
    for r in g.t.scene_sample.select("token", "scene_token").collect():
        scenes.setdefault(r["token"], set()).add(r["scene_token"])
    shows = [(s, str(tuple(r)[1:])) for r in situations for s in scenes[r["sample_token"]]]
    out = jobs.replay_scene_selection(spark, sf001).collect()
    assert [tuple(r)[:3] for r in out] == plain_cover(shows)


def test_ranks_agree_with_plain_resampling(spark):
    draw = np.random.default_rng(4)
    # made-up scenes: three places with close values, one far behind, one without a name
    rows = [(f"s{i}", ["north", "south", "east", "west", None][i % 5], 10,
             20 * int(draw.integers(40, 80)) + 400 * (i % 5 == 3), int(draw.integers(0, 5)))
            for i in range(60)]
    cells = spark.createDataFrame(
        rows, "scene string, place string, detections bigint, bands bigint, mismatches bigint")
    sums = PL.resampled_sums(cells.repartition(3), "scene", "place", 1500, held=2).collect()
    once = {r["place"]: tuple(r)[2:] for r in sums if r["resample"] == 0}
    plain: dict = {}
    for _, place, *values in rows:
        plain[place] = tuple(np.add(plain.get(place, (0, 0, 0)), values).tolist())
    assert once == plain
    # the mean of a Poisson sum is the plain sum, its variance the sum of squares
    for place, total in plain.items():
        drawn = [r["bands"] for r in sums if r["place"] == place and r["resample"] > 0]
        spread = np.sqrt(sum(b ** 2 for _, p, _, b, _ in rows if p == place))
        assert abs(np.mean(drawn) - total[1]) < 5 * spread / np.sqrt(1500)
        assert 0.9 < np.std(drawn) / spread < 1.1


def test_confidence_belongs_to_the_ranked_answers(spark, sf001):
    out = {(r["question"], r["answer"]): r for r in jobs.ranking_confidence(spark, sf001).collect()}
    for question, job, key in ((5, jobs.visibility_by_location, "location"),
                               (6, jobs.visibility_by_hour, "local_hour"),
                               (7, jobs.mismatches_by_location, "location")):
        ranked = {(question, None if r[key] is None else str(r[key])): r["rank"]
                  for r in job(spark, sf001).collect()}
        assert ranked == {k: r["rank"] for k, r in out.items() if k[0] == question}
    for r in out.values():
        assert 0 <= r["first_share"] <= 1 and 1 <= r["rank_low"] <= r["rank_high"]


def test_repair_stores_every_capture_once(spark, odd, scratch):
    report = jobs.misplaced_capture_repair(spark, odd, root=scratch)
    captures = TB.Tables(spark, odd).sample_data
    placed = read_table(spark, f"{scratch}/captures")
    unplaced = read_table(spark, f"{scratch}/unplaced")
    assert placed.count() + unplaced.count() == captures.count()
    lost = {(r["token"], r["split"]) for r in report.where("nearest_sample_token is null").collect()}
    assert {(r["token"], r["split"]) for r in unplaced.collect()} == lost
    moved = {(r["token"], r["split"]): r["nearest_sample_token"] for r in report.collect()}
    before = {(r["token"], r["split"]): r["sample_token"] for r in captures.collect()}
    for r in placed.collect():
        key = r["token"], r["split"]
        assert r["sample_token"] == moved.get(key, before[key])


def test_texts_that_no_type_holds(spark, scratch):
    ints = ["1", " +12\t", "-7", "2147483648", "1.5", "", " ", "x", None, "0000000000012", "1 2"]
    dates = ["2018-02-29", "2020-02-29", "2020-2-9", " 2018-10-01 ", "2018-10-01T00", None, "", "a",
             "20181001", "2018-13-01", "0001-01-01"]
    df = spark.createDataFrame(list(zip(ints, dates)), "i string, d string")
    out = {r["column_name"]: tuple(r) for r in QC.cast_losses(
        {"t": df}, {("t", "i"): "int", ("t", "d"): "date"}).collect()}
    assert out == {"i": ("t", "i", "int", 10, 6, ""), "d": ("t", "d", "date", 10, 7, "")}
    typed = QC.typed_columns(df, {"i": "int", "d": "date"})
    assert [r["i"] for r in typed.collect()] == [1, 12, -7, None, None, None, None, None, None, 12,
                                                 None]
    assert [r for r in QC.cast_losses({"t": df.limit(0)}, {("t", "i"): "int"}).collect()] == [
        ("t", "i", "int", 0, 0, None)]
