"""Stretches of words that repeat themselves with a fixed period.

Squares, two equal stretches side by side, are caught while words arrive.  Every
completed block of 2**k words gets a catcher.  It compares the words from its block
on with those that follow one period later, for periods of 2**k to 2**(k+1) - 1
words, which all begin in the next block.  Squares of one period in neighbouring
blocks merge into one run, whose ends are then found by comparing the words around
it.  The catchers of one size advance together, as numpy vectors over all texts of
a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from drivelake.llm.words import WordHasher, mix, text_batches, with_fields

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_LEFT = np.uint64(0xD6E8FEB86659FD93)


def _reach(same: np.ndarray) -> np.ndarray:
    """How many leading columns hold in each row."""
    return np.where(same.all(1), same.shape[1], np.argmin(same, 1))


def _caught(words: np.ndarray, pairs: np.ndarray, size: int) -> np.ndarray:
    """Start, end and period of the runs whose period is ``size`` to ``2 * size - 1``.

    ``pairs`` identifies the ``2 * size`` words from each place on.
    """
    catchers = len(pairs) // size
    if catchers < 2:
        return np.empty((0, 3), np.int64)
    # the places of the next block, one row per catcher; the last block may be short
    places = np.arange(size, len(pairs))
    hits = places[pairs[size:] == np.repeat(pairs[::size], size)[:len(places)]]
    block = hits // size - 1
    first = np.flatnonzero(np.diff(block, prepend=-1))
    start, period = block[first] * size, hits[first] - block[first] * size
    # neighbouring catchers with one period hold one run
    joined = (np.diff(start) == size) & (np.diff(period) == 0)
    heads = np.flatnonzero(np.concatenate([[True], ~joined]))[:len(start)]
    tails = np.flatnonzero(np.concatenate([~joined, [True]]))[:len(start)]
    out = []
    for part in range(0, len(heads), max(1, (1 << 20) // size)):
        head, tail = (x[part:part + max(1, (1 << 20) // size)] for x in (heads, tails))
        q, low, high = period[head][:, None], start[head], start[tail] + 2 * size
        steps = np.arange(size)
        back = low[:, None] - 1 - steps
        before = (back >= 0) & (words[np.maximum(back, 0)] == words[np.maximum(back, 0) + q])
        on = high[:, None] + steps
        after = (on + q < len(words)) & (
            words[np.minimum(on, len(words) - 1)] == words[np.minimum(on + q, len(words) - 1)])
        out.append(np.column_stack(
            [low - _reach(before), high + q[:, 0] + _reach(after), q[:, 0]]))
    return np.concatenate(out) if out else np.empty((0, 3), np.int64)


def find_runs(texts: list[np.ndarray], least_words: int = 6, least_repeats: int = 4
              ) -> list[np.ndarray]:
    """Rows of start, length and period of each text's runs, by start and period.

    ``texts`` holds one 64-bit hash per word.  A run has at least
    ``least_words`` words and ``least_repeats`` (4 or more) periods; the period is
    the smallest one, and no neighbouring word continues it.
    """
    longest_first = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in longest_first], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    # a word of its own after each text, so that no run crosses into the next
    words = np.zeros(offsets[-1], np.uint64)
    for at, i in zip(offsets, longest_first):
        words[at:at + len(texts[i])] = texts[i]
    words[offsets[1:] - 1] = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(40))
    found, size, pairs = [np.empty((0, 3), np.int64)], 1, words
    while True:
        kept = int(np.searchsorted(-sizes, -least_repeats * size, "right"))
        pairs = pairs[:offsets[kept]]
        if kept == 0 or len(pairs) <= size:
            break
        pairs = mix(pairs[:-size] * _LEFT + pairs[size:])
        found.append(_caught(words, pairs, size))
        size *= 2
    runs = np.concatenate(found)
    # a multiple of the smallest period gives the same stretch once more
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(1)]
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(least_words, least_repeats * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    out: list[np.ndarray] = [runs[:0]] * len(texts)
    cuts = np.searchsorted(runs[:, 0], offsets)
    for k in np.flatnonzero(np.diff(cuts)):
        part = runs[cuts[k]:cuts[k + 1]]
        out[longest_first[k]] = np.column_stack(
            [part[:, 0] - offsets[k], part[:, 1] - part[:, 0], part[:, 2]])
    return out


def _once(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text``, of each run only the first period."""
    words = text.split()
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``: periodic stretches of ``text`` and the rest.

    Words are separated by white space of ASCII.  ``runs`` lists start (a word
    number from 0), length and period in words of every stretch of at least
    ``least_words`` words that repeats its smallest period ``least_repeats``
    times or more, by start and period; stretches may overlap.  ``collapsed``
    keeps each word that no run holds after its first period, joined by blanks.

    Whole texts are read, whatever their length.  A null or empty text and one
    without words have no runs and an empty ``collapsed``.  Repeated rows and
    other columns stay; columns of the two new names are replaced.
    """
    if least_repeats < 4:
        raise ValueError("least_repeats must be 4 or more")
    rest = docs.drop("runs", "collapsed")
    names = [*rest.columns, "runs", "collapsed"]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch, texts in text_batches(batches, most=2 << 20):
            hashes, first = hasher.batch(texts)
            runs = find_runs(np.split(hashes, first[1:-1]), least_words, least_repeats)
            joined = np.concatenate(runs)
            listed = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(r) for r in runs])]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(joined[:, i]) for i in range(3)],
                                           ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, listed, pa.array(map(_once, texts, runs), pa.binary()).cast(
                    pa.string())], names)

    return rest.mapInArrow(collapse, with_fields(rest.schema, runs=RUNS, collapsed="string"))
