"""Text quality from how well dictionaries of good and of bad text compress it.

A zstandard dictionary of good examples shortens texts like them, one of bad
examples shortens others.  The difference of the two compressed sizes, per byte
of text, becomes a probability by logistic regression on labelled texts that
the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.words import text_batches, with_fields
from drivelake.sources.storage import cut_lineage

BLOCK = 4096
DICTIONARY = 1 << 16


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text and the weights of the regression."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """Compresses texts with the dictionaries of a model."""

    def __init__(self, model: CompressionModel) -> None:
        self._weights = model.weights
        self._compress = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d), write_dict_id=False,
            write_content_size=False).compress for d in (model.good, model.bad)]

    def features(self, text: bytes) -> list[float]:
        """Size difference per byte, and the share of the size that remains.

        Blocks are compressed one by one, or a long text would soon serve as
        its own dictionary.
        """
        blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
        good, bad = (sum(map(len, map(f, blocks))) for f in self._compress)
        size = len(text) + 64
        return [1.0, 20 * (bad - good) / size, 10 * min(good / size, 0.2), 64 / size]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        x = np.array([self.features(t) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(x @ self._weights, -30, 30)))


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w)
    return w


def _features(texts: DataFrame, model: CompressionModel) -> list:
    """Quality and features of each of ``texts``, computed by the tasks that read them."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch, pieces in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(map(scorer.features, pieces))],
                ["quality", "features"])

    return texts.select("quality", "text").mapInArrow(
        features, "quality int, features array<double>").collect()


def fit_compression_model(docs: DataFrame, labels: DataFrame, per_class: int = 4000,
                          blocks: int = 4000) -> CompressionModel:
    """Fit on ``docs (doc_id, text)`` with ``labels (doc_id, quality)``, 1 for good and 0 for bad.

    About ``per_class`` labelled documents of each class are drawn by a hash of
    their id, so every run learns from the same ones and only their texts leave
    the scan.  The texts of one half build the dictionaries, from ``blocks`` blocks
    of each class that a hash draws among all their blocks; those of the other half
    fit the weights.  Both read whole texts.

    Null ids, texts and labels are left out.  With fewer than 16 labels or texts of a
    class every score is the share of good labels (one half if there are none).
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select(
        "doc_id", F.col("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    constant = CompressionModel(b"", b"", np.array([np.log(share / (1 - share)), 0, 0, 0]))
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 16:
        return constant
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 40)) / (1 << 40)
    wanted = F.when(F.col("quality") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    drawn = known.where(place < wanted).limit(3 * per_class)
    texts = cut_lineage(docs.select("doc_id", "text").where("text <> ''").join(
        F.broadcast(drawn), "doc_id").select(
        "doc_id", "quality", "text", (F.xxhash64("doc_id", F.lit(8)) % 2 == 0).alias("builds")))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    pieces = texts.where("builds").select("doc_id", "quality", F.posexplode(cut).alias("i", "block")
                                          ).withColumn("order", F.xxhash64("doc_id", "i"))
    good, bad = ([r["block"].encode() for r in pieces.where(F.col("quality") == q).orderBy(
        "order", "block").limit(blocks).select("block").collect()] for q in (1, 0))
    if not good or not bad:
        return constant
    model = CompressionModel(_dictionary(good), _dictionary(bad), np.zeros(4))
    rows = _features(texts.where("not builds"), model)
    y = np.array([float(r["quality"]) for r in rows])
    if len(set(y)) < 2:
        return constant
    model.weights = _regression(np.array([r["features"] for r in rows]), y)
    # classes were drawn alike; bring back how common they are
    model.weights[0] += np.log(sizes[1] / sizes[0] * (y == 0).sum() / (y == 1).sum())
    return model


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; the examples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY:]


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is good, to ``docs``.

    A column of that name is replaced.  Whole texts are read; a null text
    counts as empty, and an empty one has a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scorer.score(texts))], [*batch.schema.names, "score"])

    rest = docs.drop("score")
    return rest.mapInArrow(score, with_fields(rest.schema, score="double"))
