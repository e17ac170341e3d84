"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from drivelake import jobs
from drivelake.plans.sql import statements
from tests.compare import assert_same_rows

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_tables(spark, odd, name):
    """The same on the small tables with nulls, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, STATEMENTS[name])


def test_hot_key_path_gives_the_same_gold_tables(spark, sf001):
    """With a low threshold the stuck recorder's sample takes the broadcast path."""
    from drivelake.plans import gold as G
    from drivelake.sources.tables import Tables
    g = G.Gold(Tables(spark, sf001))
    samples = G.gold_samples(g.sample_data, g.sample, g.scene, g.log, hot_rows=100)
    assert_same_rows(samples, sf001, STATEMENTS["gold_samples"])
    det = G.detections(g.objects(("num_lidar_pts", "num_radar_pts")), g.sample_times,
                       hot_rows=5, annotations=g.t.sample_annotation)
    assert_same_rows(det, sf001, STATEMENTS["detections"])
