"""Vector search against all inner products, and the fixity audit on damaged copies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from drivelake.llm.components import connected_components
from drivelake.llm.fixity import damaged_records, warc_records
from drivelake.llm.vector_search import top_inner_products


def test_search_matches_all_products(spark):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(0, 0.3, 8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(60)]  # many equal vectors
    rows += [(20, rows[20][1]), (400, None), (401, [1.0, None]), (402, [float("nan")] * 8),
             (403, [float("inf")] * 8), (None, rows[0][1]), (404, [0.5]), (405, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = top_inner_products(df, F.col("vec_id") % 20 == 0, k=5, pivots=4, block=50, sample=64)
    good = [(i, v) for i, v in rows if i is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    ids = np.array([i for i, _ in good])
    x = np.zeros((len(good), 8))
    for line, (_, v) in zip(x, good):
        line[:len(v)] = np.floor(64 * np.array(v, np.float32).astype(float))
    want = []
    for at in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        want += [(int(ids[at]), n, int(ids[j]), int(scores[j])) for n, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_damage_is_located(spark):
    pages = spark.range(2500).selectExpr("id page_id", "concat('http://x/', id) url",
                                         "repeat(cast(id as string), 200) html")
    records = warc_records(pages, per_file=1000).cache()
    assert damaged_records(records, records).count() == 0
    copy = records.where("page_id <> 700").withColumn(
        "digest", F.when(F.col("page_id") == 1500, "broken").otherwise(F.col("digest")))
    at = {r.page_id: (r.file, r.offset) for r in records.collect()}
    assert sorted(tuple(r) for r in damaged_records(records, copy).collect()) == sorted([
        (*at[700], "missing"), (*at[1500], "changed")])
    assert damaged_records(records.limit(0), records).count() == 2500
    assert damaged_records(records.limit(0), records.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, None, None), (None, "u", ""), (1, None, None)],
                                "page_id bigint, url string, html string")
    assert warc_records(odd).count() == 3


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id a", "id - 1 b").union(
        spark.createDataFrame([(1000, 1001), (5000, 5000)], "a bigint, b bigint"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 1000: 1000, 1001: 1000}
