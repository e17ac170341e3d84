"""Language identification with averaged subword embeddings.

Character n-grams are hashed into buckets, each with a small vector.  A text is
the mean of its n-grams' vectors, and a linear softmax layer gives each
language's probability.  Vectors and layer are trained together by stochastic
gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.words import drawn_blocks, text_batches, with_fields

BUCKET_BITS = 16
SIZES = (2, 3, 4)
SLICE = 1 << 20
# capitals become small letters; ASCII other than letters separates words
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
               for b in range(256))


def ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the n-grams that start in each slice of a text, for each size."""
    text = b" " + b" ".join(text.translate(_PLAIN).split()) + b" "
    for at in range(0, len(text), SLICE):
        data = np.frombuffer(text[at:at + SLICE + max(SIZES) - 1], np.uint8).astype(np.uint32)
        gram = data
        for n in range(2, max(SIZES) + 1):
            if len(data) < n:
                break
            gram = gram[:len(data) - n + 1] * np.uint32(256) + data[n - 1:]
            yield ((gram[:SLICE] + np.uint32(n)) * np.uint32(2654435761)
                   >> np.uint32(32 - BUCKET_BITS))


@dataclass
class LanguageModel:
    """Each bucket's vector and the layer on top, with what calibrates the result."""

    languages: list[str]
    table: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def mean(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.layer)), 0
        for buckets in ngram_buckets(text):
            # one pass over how often each bucket occurs, or over the n-grams if they are few
            if len(buckets) > 1 << BUCKET_BITS:
                total += np.bincount(buckets, minlength=len(self.table)) @ self.table
            else:
                total += self.table[buckets].sum(0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) @ self.layer + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return _softmax(self.sharpness * np.array([self.mean(t) for t in texts]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[bytes], labels: np.ndarray, languages: list[str], size: int = 16,
          epochs: int = 5, rate: float = 2.0, batch: int = 32, seed: int = 3) -> LanguageModel:
    """Train on texts; every fifth of a language calibrates the scores.

    Passages of 20 to 600 bytes are cut out anew in each epoch, so that short
    texts are learned as well as long ones.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    order = order[np.argsort(labels[order], kind="stable")]
    ranked = labels[order]
    fifth = (np.arange(len(order)) - np.searchsorted(ranked, ranked)) % 5 == 4
    held, order = order[fifth], order[~fifth]
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer = random.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def passage(text: bytes) -> bytes:
        n = int(random.integers(20, 600))
        at = int(random.integers(0, max(1, len(text) - n)))
        return text[at:at + n]

    steps, step = epochs * -(-len(order) // batch), 0
    for _ in range(epochs):
        random.shuffle(order)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            grams = [np.concatenate([*ngram_buckets(passage(texts[i]))]) for i in rows]
            counts = np.array([len(g) for g in grams])
            flat = np.concatenate(grams)
            text = np.repeat(np.arange(len(rows)), counts)
            starts = np.cumsum(counts) - counts
            hidden = np.add.reduceat(vectors[flat], starts) / counts[:, None]
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            speed = rate * (1 - step / steps)
            back = (error @ layer.T / counts[:, None]).astype(np.float32)
            layer -= speed / len(rows) * hidden.T @ error
            bias -= speed / len(rows) * error.sum(0)
            np.subtract.at(vectors, flat, speed * back[text])
            step += 1
    if len(languages) <= size:  # scores take less room than vectors
        vectors, layer = (vectors @ layer).astype(np.float32), np.eye(len(languages))
    model = LanguageModel(languages, vectors, layer, bias)
    if len(held):
        passages = [passage(texts[i]) for i in held]
        scores = np.array([model.mean(p) for p in passages])
        right = labels[held]
        model.sharpness = float(min(np.geomspace(0.25, 16, 25), key=lambda s: -np.log(
            _softmax(s * scores)[np.arange(len(held)), right] + 1e-12).sum()))
        found = _softmax(model.sharpness * scores)
        sure = found.max(1)[found.argmax(1) == right]
        model.least_score = float(np.quantile(sure, 0.01)) if len(sure) else 0.0
    return model


def fit_language_model(known: DataFrame, per_language: int = 1500) -> LanguageModel | None:
    """Fit on ``known (text, lang)``; None if no row has both.

    Every language is learned, from about ``per_language`` of its texts; longer ones
    give 4 blocks of 1,000 characters from all over the text.
    """
    rows = known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    drawn = (rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, 5)
             .select("lang", drawn_blocks("text", 4, 1000, 5)).collect())
    languages = sorted({lang for lang, _ in drawn})
    number = {lang: i for i, lang in enumerate(languages)}
    return train([t.encode() for _, t in drawn], np.array([number[x] for x, _ in drawn]),
                 languages)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``sure`` to ``docs``.

    Whole texts are read.  ``score`` is the probability of ``lang_pred``;
    ``sure`` is false below the score that 99 % of the right answers reached in
    calibration, which rejects texts in no known language.  A text that is null
    or has no letter is ``und`` with a score of 0 and not sure, and so is every
    text without a model.  Columns with these names are replaced.
    """
    rest = docs.drop("lang_pred", "score", "sure")
    if model is None:
        return rest.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("sure"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = rest.columns

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in text_batches(batches):
            letters = batch.column(len(names)).to_numpy(zero_copy_only=False)
            found = model.probabilities(texts)
            score = np.where(letters, found.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1],
                 pa.array([model.languages[i] if ok else "und"
                           for i, ok in zip(found.argmax(1), letters)]),
                 pa.array(score), pa.array(letters & (score >= model.least_score))],
                [*names, "lang_pred", "score", "sure"])

    schema = with_fields(rest.schema, lang_pred="string", score="double", sure="boolean")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has letters")
    return rest.select("*", letters).mapInArrow(identify, schema)
