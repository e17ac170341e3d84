"""Rejects texts whose characters and common words are unlike any language.

Every text has two histograms: of character classes and of common words.  Common are
the words that make up a fair share of some language, counted over the whole corpus.
The references are the mean histograms of the corpus's own languages.  A text is
rejected when its Jensen-Shannon distance from the nearest reference is too large.
Short texts have too few characters or words to judge.  Texts of a language with too
few texts for a reference would be held against others, so only their share of digits
and symbols is judged, which depends on no script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.words import WordHasher, combine, text_batches, with_fields
from drivelake.sources.storage import cut_lineage

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 5
#: Classes: other ASCII, small letter, capital, digit, space, sentence mark, other letter.
CLASSES = 7
_CLASS = np.zeros(256, np.int64)
for _class, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                   b"0123456789", SPACES, b".,;:!?'\"()-",
                                   bytes(range(0xC0, 256)), bytes(range(0x80, 0xC0))), 1):
    _CLASS[list(_members)] = _class
_CONTINUED = bytes(range(0x80, 0xC0))
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
               for b in range(256))


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of ``WINDOW`` words found twice or more in it."""
    runs = combine(hashes, WINDOW)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:len(runs)] == text[WINDOW - 1:]) if len(runs) else runs
    keys = runs[inside] ^ (text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, inside[twice], 1)
    np.add.at(cover, inside[twice] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return covered[first[1:]] - covered[first[:-1]]


class Profiler:
    """Counts and histograms of texts."""

    def __init__(self, common: np.ndarray) -> None:
        """``common`` holds the sorted hashes of the common words."""
        self._hasher, self._common = WordHasher(), common

    def profile(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """One value or histogram for each text; the last word bin holds all other words."""
        common, bins = self._common, len(self._common) + 1
        hashes, first = self._hasher.batch(texts)
        plain, plain_first = self._hasher.batch([t.translate(_PLAIN) for t in texts])
        at = np.searchsorted(common, plain)
        at = np.where(np.append(common, 0)[at] == plain, at, bins - 1)
        text = np.repeat(np.arange(len(texts)), np.diff(plain_first))
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
        return {
            "n_words": np.diff(first),
            "word_chars": np.array([len(t.translate(None, SPACES + _CONTINUED)) for t in texts]),
            "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts]),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
            "n_repeat_words": repeated_words(hashes, first),
            "classes": np.array([np.bincount(_CLASS[np.frombuffer(t, np.uint8)],
                                             minlength=CLASSES + 1)[:CLASSES] for t in texts]),
            "common": np.bincount(text * bins + at,
                                  minlength=len(texts) * bins).reshape(-1, bins)}


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Texts under 10 words, or with over a fifth of them in repeated runs."""
    return (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def distance(found: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``found`` from each reference."""
    p = _shares(found)
    out = np.zeros((len(p), len(references)))
    for i, q in enumerate(references):
        middle = np.maximum((p + q) / 2, 1e-300)
        out[:, i] = (p * np.log2(np.maximum(p, 1e-300) / middle)
                     + q * np.log2(np.maximum(q, 1e-300) / middle)).sum(1) / 2
    return np.sqrt(np.maximum(out, 0))


def digits_and_symbols(classes: np.ndarray) -> np.ndarray:
    """Histogram of digits, other ASCII and all the rest, from one of character classes."""
    return np.column_stack([classes[:, 3], classes[:, 0],
                            classes.sum(1) - classes[:, 3] - classes[:, 0]])


def common_words(docs: DataFrame, least_share: float) -> np.ndarray:
    """Sorted hashes of the words that are ``least_share`` or more of a language's words.

    All words of ``docs (lang, text)`` are counted, A-Z lower-cased, without digits and
    marks.  A language has at most ``1 / least_share`` common words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch, texts in text_batches(batches, most=32 << 20):
            words, first = hasher.batch([t.translate(_PLAIN) for t in texts])
            langs = batch.column("lang").dictionary_encode()
            of = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(first))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                found, times = np.unique(words[of == i], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                     pa.array(times)], ["lang", "word", "n"])

    counts = cut_lineage(docs.where("lang is not null").select("lang", "text").mapInArrow(
        count, "lang string, word bigint, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    found = counts.join(totals, "lang").where(F.col("n") >= least_share * F.col("total"))
    return np.sort(np.array([r["word"] for r in found.select("word").distinct().collect()],
                            np.int64).view(np.uint64))


def language_references(docs: DataFrame, common: np.ndarray, least_chars: int, least_words: int,
                        least_texts: int) -> tuple[set[str], dict[str, np.ndarray]]:
    """Languages of ``docs (lang, text)`` and their mean histograms, one row each.

    All texts count that pass the base rule and are long enough.  Languages
    with fewer than ``least_texts`` of these have no reference.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(common)
        for batch, texts in text_batches(batches, most=_slice(common)):
            found = profiler.profile(texts)
            usable = (~base_failed(found) & (found["n_words"] >= least_words)
                      & (found["word_chars"] >= least_chars))
            shares = np.column_stack([_shares(found["classes"]), _shares(found["common"])])
            of = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in {x for x in of[usable] if x is not None}:
                rows = usable & (of == lang)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang], "texts": [int(rows.sum())],
                    "shares": [shares[rows].sum(0).tolist()]})

    bins = CLASSES + len(common) + 1
    sums = docs.select("lang", "text").mapInArrow(
        add_up, "lang string, texts bigint, shares array<double>")
    # one row per bin, so that any number of common words works
    rows = (sums.select("lang", "texts", F.posexplode("shares").alias("bin", "share"))
            .groupBy("lang", "bin").agg(F.sum("texts").alias("texts"), F.sum("share").alias("share"))
            .where(F.col("texts") >= least_texts).orderBy("lang", "bin").collect())
    means = np.array([r["share"] / r["texts"] for r in rows]).reshape(-1, bins)
    return {r["lang"] for r in rows}, {"classes": means[:, :CLASSES], "common": means[:, CLASSES:]}


def _slice(common: np.ndarray) -> int:
    """Bytes of text to profile at once: fewer if their histograms are wide."""
    return (8 << 20) // (1 + len(common) // 500)


def judge_texts(docs: DataFrame, keep: list[str] | None = None, most_classes: float = 0.28,
                most_common: float = 0.45, least_chars: int = 200, least_words: int = 50,
                least_texts: int = 20, least_share: float = 0.005) -> DataFrame:
    """Judge every text of ``docs (text, lang)`` by the languages of the whole table.

    Returns the columns ``keep`` of ``docs`` (default: all) with ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (see :func:`base_failed`), ``class_distance`` and
    ``common_distance`` from the nearest language, and ``kept``.  Columns with
    these names are replaced.  A text is dropped if it fails the base rule or a
    distance exceeds its limit.  The base rule alone decides, and distances are null, for
    a text under ``least_chars`` or ``least_words``.  For one of a language with fewer
    than ``least_texts`` usable texts, ``class_distance`` is that of its digits and
    symbols, and ``common_distance`` is null.  ``least_share`` says which words are
    common (:func:`common_words`).

    All other texts, and those of unknown (null) language, are compared with every
    reference.  Null and empty texts have no words and fail.
    """
    common = common_words(docs, least_share)
    known, references = language_references(docs, common, least_chars, least_words, least_texts)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*counts, "base_failed", "class_distance", "common_distance", "kept"]
    names = [c for c in keep or docs.columns if c not in added]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(common)
        for batch, texts in text_batches(batches, " text", _slice(common)):
            found = profiler.profile(texts)
            failed = base_failed(found)
            alone = (found["n_words"] < least_words) | (found["word_chars"] < least_chars)
            small = np.array([x is not None and x not in known
                              for x in batch.column(" lang").to_pylist()], bool)
            far = np.zeros((2, len(texts)))
            if known:
                each = [distance(found[c], references[c]) for c in ("classes", "common")]
                nearest = (each[0] / most_classes + each[1] / most_common).argmin(1)
                far = np.array([e[np.arange(len(texts)), nearest] for e in each])
                far[0, small] = distance(digits_and_symbols(found["classes"][small]),
                                         digits_and_symbols(references["classes"])).min(1)
            else:
                alone[:] = True
            unlike = ~alone & ((far[0] > most_classes) | ~small & (far[1] > most_common))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *[pa.array(found[c]) for c in counts], pa.array(failed),
                 pa.array(far[0], mask=alone), pa.array(far[1], mask=alone | small),
                 pa.array(~failed & ~unlike)], [*names, *added])

    rows = docs.select(*names, F.col("lang").alias(" lang"), F.col("text").alias(" text"))
    return rows.mapInArrow(judge, with_fields(
        rows.drop(" lang", " text").schema, **dict.fromkeys(counts, "bigint"), base_failed="boolean",
        class_distance="double", common_distance="double", kept="boolean"))
