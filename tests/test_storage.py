"""Readers, sinks and archive landing, with real files in a scratch folder."""

from __future__ import annotations

import hashlib
import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from drivelake import jobs
from drivelake.plans import publish as P
from drivelake.plans import refresh as R
from drivelake.plans import silver as S
from drivelake.sources import archives as A
from drivelake.sources import lake
from drivelake.sources import tables as TB
from drivelake.sources.storage import (append_batch, current_path, remove_superseded, replace_table,
                                       replace_values, rows_with)


def _add(tar, name, data=b"", kind="file", target=None):
    info = tarfile.TarInfo(name)
    if kind == "dir":
        info.type = tarfile.DIRTYPE
        tar.addfile(info)
    elif kind == "symlink":
        info.type = tarfile.SYMTYPE
        info.linkname = target
        tar.addfile(info)
    else:
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))


def _archive(folder, name, members):
    path = os.path.join(folder, name)
    with tarfile.open(path, "w:gz") as tar:
        for m in members:
            _add(tar, *m)
    return path


def test_landing_refuses_unsafe_members(spark, scratch):
    good = b'[{"token": "k", "name": "vehicle.car"}]'
    path = _archive(scratch, "v9-test_meta.tgz", [
        ("v9-test", b"", "dir"),
        ("v9-test/category.json", good),
        ("../outside.json", b"x"),
        ("/tmp/absolute.json", b"x"),
        ("v9-test/latest.json", b"", "symlink", "v9-test/category.json"),
        ("v9-test/extra/deep.json", b"x"),
        ("v9-test/twice.json", b"1"),
        ("v9-test/twice.json", b"2"),
    ])
    root = os.path.join(scratch, "lake")
    counts = A.land_archives(spark, [path], root, "v9")
    assert counts == {"landed": 1, "refused": 7}
    landed = os.path.join(root, "v9", "bronze", "v9-test_meta", "v9-test", "category.json")
    with open(landed, "rb") as f:
        assert f.read() == good
    manifest = lake.read_table(spark, os.path.join(root, "v9", "bronze", "manifest")).collect()
    assert [(m.member_path, m.target_path, m.sha256) for m in manifest] == [
        ("v9-test/category.json", "v9/bronze/v9-test_meta/v9-test/category.json",
         hashlib.sha256(good).hexdigest())]
    written = [os.path.join(d, f) for d, _, fs in os.walk(scratch) for f in fs]
    assert not any("outside" in w or "absolute" in w for w in written)
    reasons = {r.member_path: r.reason for r in lake.read_table(spark, 
        os.path.join(root, "v9", "bronze", "refused")).collect()}
    assert reasons["../outside.json"] == "unsafe_path"
    assert reasons["v9-test/latest.json"] == "not_a_file"
    assert reasons["v9-test/twice.json"] == "listed_twice"
    assert reasons["v9-test/extra/deep.json"] == "not_one_folder_deep"
    # a second landing gives the same files
    assert A.land_archives(spark, [path], root, "v9") == counts


def test_json_array_reader(spark, scratch):
    empty = os.path.join(scratch, "category.json")
    with open(empty, "w") as f:
        f.write("[]")
    read = lambda path, schema: lake.read_json_arrays(spark, {path: ""}, schema,
                                                      os.path.join(scratch, "lines"))
    df = read(empty, TB.CATEGORY)
    assert df.count() == 0 and df.schema == TB.CATEGORY
    # made-up broken export file: cut off in the middle of an object
    broken = os.path.join(scratch, "scene.json")
    with open(broken, "w") as f:
        f.write('[{"token": "a", "nbr_samples": 3}, {"token": "b", "nbr_sa')
    with pytest.raises(Exception):
        read(broken, lake._export_schema("scene")).collect()
    wrong = os.path.join(scratch, "scene2.json")
    with open(wrong, "w") as f:
        f.write('[{"token": "a", "nbr_samples": "three"}]')
    with pytest.raises(Exception):
        read(wrong, lake._export_schema("scene")).collect()


def test_replace_table_keeps_old_copy_until_new_one_is_complete(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.range(3), path)
    bad = spark.range(5).select((F.col("id") / F.when(F.col("id") < 4, 1)).alias("id"))
    failing = bad.select(F.assert_true(F.col("id").isNotNull()).alias("x"))
    with pytest.raises(Exception):
        replace_table(failing, path)
    assert lake.read_table(spark, path).count() == 3
    replace_table(spark.range(7), path)
    assert lake.read_table(spark, path).count() == 7
    # a write may read the table it replaces, and no more than two copies are kept
    replace_table(lake.read_table(spark, path).where("id > 2"), path)
    assert lake.read_table(spark, path).count() == 4
    assert sorted(os.listdir(path)) == ["copy=1", "copy=2"]


def test_replayed_batches_count_once(spark, scratch):
    from drivelake.streaming.jobs import read_batches
    path = os.path.join(scratch, "b")
    for batch, rows in ((0, 3), (0, 3), (1, 2), (1, 2)):
        append_batch(spark.range(rows), path, batch)
    assert read_batches(spark, path, "id bigint").count() == 5


def test_vehicle_text_survives_partition_folders(spark, scratch):
    rows = [("t1", "f", "0031", "boston-seaport"), ("t2", "f", None, "depot"),
            ("t3", "f", "008", "a-b-c"), ("t4", "f", "", "depot")]
    log = S.silver_log(spark.createDataFrame(
        [(t, f, v, None, loc, "trainval") for t, f, v, loc in rows], TB.DRIVE_LOG))
    path = os.path.join(scratch, "log")
    lake.write_counted(log, path, ["vehicle"])
    back = lake.read_table(spark, path, R.silver_schema(spark, "log")).select(*log.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, log.collect()), key=str)


def test_csv_round_trip(spark, scratch, odd):
    for name, df in jobs.silver_tables(spark, odd).items():
        path = os.path.join(scratch, name)
        n = P.export_csv(df, path)
        assert n == df.count()
        assert len([f for f in os.listdir(path) if f.endswith(".csv")]) <= 10
        back = P.read_csv_table(spark, path, df.schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def _files(folder):
    return {os.path.relpath(os.path.join(d, f), folder) for d, _, files in os.walk(folder)
            for f in files if f.endswith(".parquet")}


def test_partition_refresh_leaves_other_partitions(spark, scratch, sf001):
    objects = jobs.gold_objects(spark, sf001)
    path = os.path.join(scratch, "objects")
    lake.write_counted(objects, path, ["object"])
    folder = current_path(spark, path)
    before = _files(folder)
    chosen = objects.where(F.col("object").isin("car", "bicycle"))
    assert replace_values(objects, path, "object", ["car", "bicycle"]) == chosen.count()
    changed = before ^ _files(folder)
    assert changed and {f.split("/")[0] for f in changed} == {
        "object_folder=car", "object_folder=bicycle"}
    # any Parquet tool reads the result
    stored = spark.read.parquet(folder).select(*objects.columns)
    assert stored.exceptAll(objects).count() == 0 and objects.exceptAll(stored).count() == 0


def test_partition_refresh_empties_values_without_rows(spark, scratch):
    path = os.path.join(scratch, "leaves")
    old = spark.createDataFrame([("car", 1), ("bus", 2), (None, 3), ("", 4), ("a:b/c", 5)],
                                "object string, n int")
    replace_table(old, path, ["object"])
    assert replace_values(old.where("n = 4"), path, "object", ["car", "", "a:b/c", "new"]) == 1
    for rows in (lake.read_table(spark, path), spark.read.parquet(current_path(spark, path))):
        assert {(r.object, r.n) for r in rows.collect()} == {("bus", 2), (None, 3), ("", 4)}
    replace_values(old.where("n = 1"), path, "object", ["car"])
    assert lake.read_table(spark, path, within={"object": "car"}).count() == 1
    replace_values(old.limit(0), path, "object", [""])
    assert {r.n for r in lake.read_table(spark, path).collect()} == {1, 2, 3}


def test_batches_extend_a_refreshed_table(spark, scratch):
    path = os.path.join(scratch, "extended")
    rows = spark.createDataFrame([("0031", 1), (None, 2)], "vehicle string, n int")
    replace_table(rows, path, ["vehicle"], batches=True)
    for _ in range(2):
        append_batch(rows, path, 0, "a", ["vehicle"])
    append_batch(rows.limit(0), path, 0, "b", ["vehicle"])
    assert lake.read_table(spark, path, within={"vehicle": "0031"}).count() == 2
    assert lake.read_table(spark, path).count() == 4
    assert spark.read.parquet(current_path(spark, path)).count() == 4


def _rows_scanned(df):
    """Rows that the scan of a plain filter query hands on, after skipping row groups and pages."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().get("numOutputRows").get().value()
               for i in range(leaves.size()))


def test_lookups_read_a_small_share(spark, scratch):
    rows = spark.range(200_000).select(
        F.md5(F.col("id").cast("string")).alias("token"), (F.col("id") % 3).cast("string").alias("v"))
    path = os.path.join(scratch, "tokens")
    replace_table(rows, path, ["v"], batches=True, find_by="token",
                  options={"parquet.block.size": "200000", "parquet.page.size": "20000"})
    append_batch(rows.limit(10), path, 0, partition_by=["v"], find_by="token")
    tokens = [r.token for r in rows.where("id % 8000 = 4001").collect()]
    assert len(tokens) == 25
    found = rows_with(lake.read_table(spark, path), "token", [*tokens, tokens[0], None, "unknown"])
    assert sorted(r.token for r in found.collect()) == sorted(tokens)
    one = rows_with(lake.read_table(spark, path), "token", tokens[:1])
    assert one.count() == 1 and _rows_scanned(one) < 5_000  # of 200,000
    assert _rows_scanned(found) < 50_000
    assert rows_with(lake.read_table(spark, path), "token", [None]).count() == 0


def test_sample_lookup_equals_gold_rows(spark, odd, scratch):
    gold = jobs.gold_samples(spark, odd)
    tokens = sorted({r.sample_token for r in gold.collect()})[:12]
    for _ in range(2):  # the second time from the table stored before
        found = jobs.sample_lookup(spark, odd, tokens, scratch)
        expected = gold.where(F.col("sample_token").isin(tokens))
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_superseded_copies_are_removed_on_request(spark, scratch):
    path = os.path.join(scratch, "twice")
    empty = spark.createDataFrame([], "vehicle string, n int")
    replace_table(empty, path, ["vehicle"])
    replace_table(empty, path, ["vehicle"])
    assert remove_superseded(spark, path) == 1 and len(os.listdir(path)) == 1
    assert spark.read.parquet(current_path(spark, path)).count() == 0
    assert lake.read_table(spark, path).columns == ["vehicle", "n"]


def test_copies_of_earlier_runs_are_overwritten_and_cut_off_ones_ignored(spark, scratch):
    path = os.path.join(scratch, "t")
    # as an earlier process leaves them: an old copy and one that was cut off
    spark.range(3).write.parquet(f"{path}/copy=1")
    os.makedirs(f"{path}/copy=2")
    with open(f"{path}/copy=2/part-0.parquet", "wb") as f:
        f.write(b"PAR1 cut off")
    assert lake.read_table(spark, path).count() == 3
    assert remove_superseded(spark, path) == 0
    for rows in (4, 5):
        replace_table(spark.range(rows), path)
        assert lake.read_table(spark, path).count() == rows
    assert sorted(os.listdir(path)) == ["copy=1", "copy=2"]


def test_capture_upsert_one_row_per_token(spark, odd):
    out = jobs.capture_upsert(spark, odd)
    sd = TB.read_table(spark, odd, "sample_data")
    assert out.count() == out.select("token").distinct().count()
    assert out.count() == sd.where(F.col("token").isNotNull()).select("token").distinct().count()
    tested = sd.where(F.col("split") == "test").select("token").distinct()
    assert out.join(tested, "token").where(F.col("source_split") != "test").count() == 0


def test_warehouse_republish_replaces(spark, sf0001, scratch):
    first = {r.table_name: r.rows for r in jobs.warehouse_publish(spark, sf0001,
                                                                   root=scratch).collect()}
    again = {r.table_name: r.rows for r in jobs.warehouse_publish(spark, sf0001,
                                                                   root=scratch).collect()}
    assert first == again
    assert first["samples"] == jobs.gold_samples(spark, sf0001).count()


def test_readers_never_miss_a_published_table(spark, scratch):
    publish = lambda df: P.publish_gold(spark, {"t": df}, "readers", "v1", scratch)
    publish(spark.range(3))
    reader = spark.sql("SELECT * FROM readers_v1.t")
    publish(spark.range(5).withColumn("more", F.lit("x")))
    assert reader.count() == 3  # a query that began before goes on with the old rows
    assert spark.sql("SELECT id, more FROM readers_v1.t").count() == 5
    with pytest.raises(Exception):
        publish(spark.range(4).select(F.raise_error(F.lit("stopped")).alias("id")))
    assert spark.sql("SELECT * FROM readers_v1.t").count() == 5


def test_annotation_checks_store_valid_and_quarantined(spark, odd, scratch):
    from drivelake.plans import quality as QC
    t = TB.Tables(spark, odd)
    checked = QC.annotation_checks(t.sample_annotation, t.scene_sample, t.object_instance,
                                   t.visibility)
    path = os.path.join(scratch, "checks")
    counts = QC.store_annotation_checks(checked, path)
    assert sum(counts.values()) == t.sample_annotation.count()
    valid = QC.read_valid(spark, path, t.sample_annotation.columns)
    bad = QC.read_quarantine(spark, path)
    assert valid.count() + bad.count() == t.sample_annotation.count()
    assert valid.exceptAll(t.sample_annotation).count() == 0


def test_bronze_inventory_counts_landed_files(spark, scratch):
    folder = os.path.join(scratch, "v1", "bronze", "v1-test_meta", "v1-test")
    os.makedirs(folder)
    for name, data in (("log.00000.json", b"[]"), ("log.00001.json", b"[ ]"),
                       ("scene.json", b"[{}]")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    got = {(r.split, r.entity): (r.files, r.total_bytes)
           for r in lake.bronze_inventory(spark, scratch, "v1").collect()}
    assert got == {("test", "log"): (2, 5), ("test", "scene"): (1, 4)}


def test_geometry_text_parses_back(spark, odd):
    from drivelake.functions.columns import json_array_values
    from drivelake.plans import quality as QC
    ann = TB.Tables(spark, odd).sample_annotation
    text = QC.annotation_geometry_text(ann)
    back = text.select("token", json_array_values("translation_text").alias("translation"),
                       json_array_values("size_text").alias("size"),
                       json_array_values("rotation_text").alias("rotation"))
    orig = ann.select("token", "translation", "size", "rotation")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert text.where(F.col("translation_text").contains(" ")).count() == 0


def test_json_arrays(spark, scratch):
    import json
    # made-up scene rows, with nulls, non-ASCII text and odd spacing
    rows = [{"token": f"t{i}", "log_token": None if i % 7 == 0 else f"l{i % 3}",
             "nbr_samples": i, "name": f"scene-{i}", "description": "Straße, café [x]"}
            for i in range(2500)]
    path = os.path.join(scratch, "scene.00000.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(" [\n" + ",\n  ".join(json.dumps(r, ensure_ascii=False) for r in rows) + "\n] \n")
    schema = lake._export_schema("scene")
    lines = os.path.join(scratch, "lines")
    df = lake.read_json_arrays(spark, {path: ""}, schema, lines)
    got = sorted((r.token, r.log_token, r.nbr_samples, r.description) for r in df.collect())
    want = sorted((r["token"], r["log_token"], r["nbr_samples"], r["description"]) for r in rows)
    assert got == want
    empty = os.path.join(scratch, "e.json")
    with open(empty, "w") as f:
        f.write("[ ]")
    both = {path: "", empty: ""}
    assert lake.read_json_arrays(spark, both, schema, lines).count() == 2500
    assert len(os.listdir(lines)) == 2  # the first file was converted once
    with open(empty, "w") as f:
        json.dump(rows[:3], f, indent=2)  # the same file delivered again, with line breaks
    both[empty] = "changed"
    assert lake.read_json_arrays(spark, both, schema, lines).count() == 2503
    # made-up broken files: cut off, missing comma, wrong type
    for n, text in enumerate(['[{"token": "a"}, {"token": "b"',
                              '[{"token": "a"} {"token": "b"}]',
                              '[{"token": "a", "nbr_samples": "three"}]']):
        bad = os.path.join(scratch, f"bad{n}.json")
        with open(bad, "w") as f:
            f.write(text)
        with pytest.raises(Exception):
            lake.read_json_arrays(spark, {bad: ""}, schema, lines).collect()


def test_array_splitter_across_chunk_edges(scratch, monkeypatch):
    import json
    monkeypatch.setattr(lake, "_CHUNK", 7)
    # made-up values with multi-byte characters that straddle chunk edges
    rows = [{"token": f"t{i}", "description": "ÄÖÜ ß 漢字 " * (i % 4), "nbr_samples": i}
            for i in range(60)]
    path = os.path.join(scratch, "scene.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("[" + ",".join(json.dumps(r, ensure_ascii=False) for r in rows) + "]")
    assert [json.loads(t) for t in lake._array_elements(path)] == rows


def test_next_delivery_replaces_changed_files_only(spark, scratch):
    root = os.path.join(scratch, "lake")
    os.makedirs(os.path.join(scratch, "later"))
    # made-up deliveries of one version
    first = _archive(scratch, "v8-test_meta.tgz", [
        ("v8-test/scene.0.json", b'[{"token": "a"}]'), ("v8-test/scene.1.json", b'[{"token": "b"}]'),
        ("v8-test/scene.2.json", b'[{"token": "c"}]')])
    second = _archive(os.path.join(scratch, "later"), "v8-test_meta.tgz", [
        ("v8-test/scene.0.json", b'[{"token": "a"}]'), ("v8-test/scene.1.json", b'[{"token": "B"}]'),
        ("v8-test/scene.3.json", b'[{"token": "d"}]')])
    folder = os.path.join(root, "v8", "bronze", "v8-test_meta", "v8-test")
    tokens = lambda: sorted(r.token for r in lake.read_bronze(
        spark, root, "v8", "scene", splits=("test",)).collect())
    A.land_archives(spark, [first], root, "v8")
    assert tokens() == ["a", "b", "c"]
    kept = os.stat(os.path.join(folder, "scene.0.json")).st_mtime_ns
    for changes in ({"0": "unchanged", "1": "changed", "2": "removed", "3": "new"},
                    {"0": "unchanged", "1": "unchanged", "3": "unchanged"}):
        A.land_archives(spark, [second], root, "v8")
        assert tokens() == ["B", "a", "d"]
        assert sorted(os.listdir(folder)) == ["scene.0.json", "scene.1.json", "scene.3.json"]
        stored = lake.read_table(spark, os.path.join(root, "v8", "bronze", "changes")).collect()
        assert {r.target_path.split(".")[-2]: r.change for r in stored} == changes
    assert os.stat(os.path.join(folder, "scene.0.json")).st_mtime_ns == kept


def test_inferred_types(spark, scratch):
    import json
    # made-up rows: a whole number, a double, a flag, text, a list and an all-null field
    rows = [{"a": i, "b": i + 0.5, "c": i % 2 == 0, "d": f"x{i}", "e": [1.0, 2.0], "f": None}
            for i in range(50)]
    path = os.path.join(scratch, "t.json")
    with open(path, "w") as f:
        f.write(json.dumps(rows))
    found = lake.inferred_json_types(spark, {"t": [path]}, work=os.path.join(scratch, "w"))
    want = {("t", "a", "bigint"), ("t", "b", "double"), ("t", "c", "boolean"),
            ("t", "d", "string"), ("t", "e", "array<double>"), ("t", "f", "string")}
    assert {tuple(r) for r in found.collect()} == want
    with open(path, "w") as f:
        f.write(json.dumps(rows)[:-20])  # cut off on purpose
    with pytest.raises(Exception):
        lake.inferred_json_types(spark, {"t": [path]}, work=os.path.join(scratch, "w2"))


def test_bronze_reads_the_last_delivery(spark, scratch):
    root = os.path.join(scratch, "lake")
    one, two = b'[{"token": "a"}]', b'[{"token": "b"}]'  # made-up scenes
    both = _archive(scratch, "v8-test_meta.tgz", [("v8-test/scene.0.json", one),
                                                   ("v8-test/scene.1.json", two),
                                                   ("v8-test/log.json", b"[]")])
    A.land_archives(spark, [both], root, "v8")
    read = lambda table: lake.read_bronze(spark, root, "v8", table, splits=("test",))
    assert sorted(r.token for r in read("scene").collect()) == ["a", "b"]
    assert lake.write_counted(read("drive_log"), os.path.join(scratch, "log"), ["vehicle"]) == 0
    with pytest.raises(FileNotFoundError):
        read("scene_sample")
    with pytest.raises(FileNotFoundError):
        lake.read_bronze(spark, root, "v8", "scene")  # no trainval split was delivered
    os.makedirs(os.path.join(scratch, "later"))
    fewer = _archive(os.path.join(scratch, "later"), "v8-test_meta.tgz",
                     [("v8-test/scene.0.json", one)])
    A.land_archives(spark, [fewer], root, "v8")
    assert [r.token for r in read("scene").collect()] == ["a"]


def test_csv_keeps_every_text(spark, scratch):
    from drivelake.plans.publish import export_csv, read_csv_table
    texts = [" outer spaces  ", "two\nlines", 'a "quoted", comma', "", None, "\\ back", "tab\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    path = os.path.join(scratch, "csv")
    assert export_csv(df, path) == len(texts)
    assert sorted(tuple(r) for r in read_csv_table(spark, path, df.schema).collect()) == list(
        enumerate(texts))


def test_small_rules(spark):
    from drivelake.functions.columns import words
    from drivelake.operators.chains import chain_heads
    text = spark.createDataFrame([("İstanbul Nord",)], "t string").select(words("t")).first()[0]
    assert len(text) == 2 and text[1] == "nord"
    pairs = spark.createDataFrame([("a", ""), ("b", "a"), ("loop", "loop"), ("c", "loop")],
                                  "token string, prev string")
    assert {r.token: r.position for r in chain_heads(pairs).collect()} == {
        "a": 0, "b": 1, "loop": None, "c": None}


def test_write_task_count_on_request(spark, scratch):
    path = os.path.join(scratch, "n")
    assert lake.write_counted(spark.range(100), path, partitions=4) == 100
    files = [f for f in os.listdir(current_path(spark, path)) if f.endswith(".parquet")]
    assert len(files) == 4


def test_array_splitter_accepts_a_byte_order_mark(scratch):
    path = os.path.join(scratch, "bom.json")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('[{"token": "a"}, {"token": "b"}]')
    assert list(lake._array_elements(path)) == ['{"token": "a"}', '{"token": "b"}']


def test_file_cap_without_shuffle(spark, scratch):
    path = os.path.join(scratch, "capped")
    assert lake.write_counted(spark.range(0, 1000, numPartitions=12), path, max_files=3) == 1000
    files = [f for f in os.listdir(current_path(spark, path)) if f.endswith(".parquet")]
    assert len(files) <= 3


def test_arrow_uris():
    from drivelake.sources.storage import arrow_uri
    assert arrow_uri("/data/x.tgz") == "file:///data/x.tgz"
    assert arrow_uri("file:/data/x.tgz") == "file:///data/x.tgz"
    assert arrow_uri("file:///data/x.tgz") == "file:///data/x.tgz"
    assert arrow_uri("s3a://bucket/x.tgz") == "s3://bucket/x.tgz"
    assert arrow_uri("hdfs://nn/x.tgz") == "hdfs://nn/x.tgz"


def test_landing_plan_on_a_listing(spark):
    # made-up listing rows of one archive
    rows = [("p", "a_meta.tgz", "v-a/log.json", "file", 3),
            ("p", "a_meta.tgz", "v-a/", "dir", 0),
            ("p", "a_meta.tgz", "v-a//x.json", "file", 1),
            ("p", "a_meta.tgz", "v-a/ spaced .json", "file", 2),
            ("p", "a_meta.tgz", "v-a/twice.json", "file", 1),
            ("p", "a_meta.tgz", "v-a/twice.json", "file", 1)]
    listing = spark.createDataFrame(
        [(p, a, m, k, n, None, None, None) for p, a, m, k, n in rows], A.LISTING)
    plan = {(r.member_path, r.status, r.reason, r.target_path)
            for r in A.landing_plan(listing, "v9").collect()}
    assert ("v-a/log.json", "landed", None, "v9/bronze/a_meta/v-a/log.json") in plan
    assert ("v-a/ spaced .json", "landed", None, "v9/bronze/a_meta/v-a/ spaced .json") in plan
    assert ("v-a/", "refused", "not_a_file", "v9/bronze/a_meta/v-a/") in plan
    assert ("v-a//x.json", "refused", "unsafe_path", "v9/bronze/a_meta/v-a//x.json") in plan
    assert ("v-a/twice.json", "refused", "listed_twice", "v9/bronze/a_meta/v-a/twice.json") in plan
