"""Bronze to silver to gold on a tiny export written by the test itself."""

from __future__ import annotations

import json
import os
import tarfile

from pyspark.sql import functions as F

from drivelake.plans import refresh as R
from drivelake.sources import lake
from drivelake.sources.tables import EXPORT_ENTITY, SEEDS, SPLITS
from tests.fixture import HandFixture


def _write_export(spark, root, version):
    """The hand fixture as JSON array files in the bronze layout (seeds in test only)."""
    fx = HandFixture(spark)
    for split in ("trainval", "test"):
        folder = lake.bronze_folder(root, version, split)
        os.makedirs(folder, exist_ok=True)
        for table, entity in EXPORT_ENTITY.items():
            df = getattr(fx, table)
            if table in SEEDS:
                if split != "test":
                    continue
            else:
                df = df.where(F.col("split") == split).drop("split")
            rows = [json.loads(j) for j in df.toJSON().collect()]
            with open(os.path.join(folder, f"{entity}.json"), "w") as f:
                json.dump(rows, f)
    return fx


def test_refresh_layers_and_rerun(spark, scratch):
    root, version = os.path.join(scratch, "lake"), "v1.0"
    fx = _write_export(spark, root, version)
    seeds = {t: n for _, t, n in R.refresh_seeds(spark, root, version)}
    assert seeds == {"category": fx.category.count(), "visibility": 4}
    sources = {t: n for _, t, n in R.refresh_sources(spark, root, version)}
    assert sources["sample_data"] == fx.sample_data.count()
    assert sources["log"] == fx.drive_log.count()
    gold = {t: n for _, t, n in R.refresh_gold(spark, root, version)}
    assert gold == {"samples": 4, "objects": 6}
    log = R.read_silver(spark, root, version, "log")
    assert sorted(r.vehicle for r in log.collect()) == ["n008", "n015", "n015"]
    first = lake.read_table(spark, lake.gold_path(root, version, "objects")).collect()
    R.refresh_gold(spark, root, version)
    again = lake.read_table(spark, lake.gold_path(root, version, "objects")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_a_full_refresh_looks_up_the_export_once(spark, scratch, monkeypatch):
    made, version = os.path.join(scratch, "made"), "v1.0"
    _write_export(spark, made, version)
    archives = [os.path.join(scratch, f"{version}-{split}_meta.tgz") for split in SPLITS]
    for archive, split in zip(archives, SPLITS):
        with tarfile.open(archive, "w:gz") as tar:
            tar.add(lake.bronze_folder(made, version, split), f"{version}-{split}")
    asked, find = [], lake.export_files
    monkeypatch.setattr(lake, "export_files", lambda *a: asked.append(a[3:]) or find(*a))
    report = R.full_refresh(spark, archives, os.path.join(scratch, "lake"), version).collect()
    assert {r.table_name: r.rows_written for r in report if r.layer == "gold"} == {
        "samples": 4, "objects": 6}
    assert sorted(asked) == sorted(
        (s, e) for t, e in EXPORT_ENTITY.items() for s in SPLITS if t not in SEEDS or s == "test")
