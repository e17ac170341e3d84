"""Which texts the near-duplicate join compares, and which rows it shuffles."""

from __future__ import annotations

import numpy as np

from drivelake.llm import ngram_join as J


def _connected(pairs, keys):
    """The component of each key, by the least one."""
    of = {k: k for k in keys}
    for a, b in pairs:
        old, new = max(of[a], of[b]), min(of[a], of[b])
        of = {k: new if v == old else v for k, v in of.items()}
    return of


def test_sets_that_link_stay_connected():
    draw = np.random.default_rng(3)
    sets = []
    for _ in range(12):
        whole = np.unique(draw.integers(0, 2 ** 63, 300, dtype=np.uint64))
        for _ in range(6):
            sets.append(np.unique(np.append(draw.choice(whole, draw.integers(230, 300), False),
                                            draw.integers(0, 2 ** 63, 9, dtype=np.uint64))))
    order = draw.permutation(len(sets))
    rows = [(int(i), len(sets[i]), J.bitmap(sets[i])) for i in order]
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert linked
    for most in (1, 3, 200):
        of = _connected(J.may_link(iter(rows), 80, most), range(len(sets)))
        assert all(of[a] == of[b] for a, b in linked)
    assert len(set(of.values())) >= 12  # unrelated sets are kept apart


def test_a_shared_passage_does_not_chain_texts(spark, monkeypatch):
    # made up for the test: each text shares one rare passage with the next
    texts = [(i, " ".join([f"p{i} q{i} r{i} s{i}", *(f"w{i}x{j}" for j in range(60)),
                           f"p{i + 1} q{i + 1} r{i + 1} s{i + 1}"])) for i in range(40)]
    texts.append((40, texts[0][1] + " end"))
    clusters = []
    components = J.connected_components

    def seen(edges):
        out = components(edges)
        clusters.append(out.count())
        return out

    monkeypatch.setattr(J, "connected_components", seen)
    rows = J.ngram_components(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert clusters[0] == 2
    assert {r.doc_id: r.component_id for r in rows} == {**{i: i for i in range(40)}, 40: 0}


def test_a_large_group_of_near_copies_gives_few_edges(spark, monkeypatch):
    # made up for the test: each text is the same passage with one word of its own
    words = [f"w{i}" for i in range(120)]
    texts = [(i, " ".join([*words[:i % 100], f"own{i}", *words[i % 100:]])) for i in range(300)]
    edges = []
    components = J.connected_components

    def seen(found):
        edges.append(found.count())
        return components(found)

    monkeypatch.setattr(J, "connected_components", seen)
    rows = J.ngram_components(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert edges[0] < tasks * len(texts)
    assert {r.component_id for r in rows} == {0}
