"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from drivelake.llm import jobs
from drivelake.llm.periodic_runs import collapse_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_rest(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[list[str]]:
    """Random words of small vocabularies, most with a few loops, some with loops of loops."""
    draw = random.Random(5)
    texts = []
    for _ in range(400):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}"
                 for _ in range(draw.choice([0, 1, 5, 6, 30, 200]))]
        for _ in range(draw.randrange(3) if words else 0):
            start, period = draw.randrange(len(words)), draw.randrange(1, 20)
            for i in range(start + period, min(len(words), start + draw.randrange(3, 9) * period)):
                words[i] = words[i - period]
        texts.append(words)
    nested = ["a"]
    for _ in range(4):
        nested = nested * 4 + [draw.choice("abc")]
    return [*texts, nested, ["x"] * 3000]


def test_runs_equal_the_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, " \n".join(w)) for i, w in enumerate(texts)],
                                 "doc_id bigint, text string")
    out = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in out[i]["runs"]] == runs
        assert out[i]["collapsed"] == plain_rest(words, runs)


def test_digests_describe_the_runs(spark):
    texts = [w for w in made_up_texts() if len(w) < 500]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)],
                                 "doc_id bigint, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in jobs.run_digests(docs).collect():
        words = texts[row["doc_id"]]
        runs = plain_runs(words)
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        expected = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        assert tuple(row)[1:] == (
            len(runs), *expected, digest("".join(f"{a},{n},{q}\n" for a, n, q in runs)),
            digest(plain_rest(words, runs)))


def test_odd_rows(spark):
    long = "one two three " * 200_000
    rows = [(1, None, 7), (2, "", 7), (3, " \t\n", 7), (4, "a a " * 6, 7), (5, long, None),
            (5, long, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    out = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"])
           for r in collapse_runs(docs).orderBy("doc_id").collect()]
    loop = (5, [(0, 600_000, 3)], "one two three")
    assert out == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "a a"), loop, loop]
    assert collapse_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(docs, least_repeats=2)
