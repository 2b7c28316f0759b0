"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed 2-, 3- and 4-byte
subwords; a linear softmax turns the average into one probability per
language.  Embeddings and softmax are trained together by stochastic gradient
descent on snippets of labelled texts.  Texts of the sample that training did
not see set the temperature of the probabilities and the probability below
which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.text_arrays import slices, sums, with_text_columns

UNKNOWN = "und"
SUBWORDS = (2, 3, 4)
BUCKETS = 1 << 16
WIDTH = 16
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 25_000
FALSE_REJECTS = 0.001


def _codes() -> np.ndarray:
    """Letters as lower case, other ASCII as one separator, bytes of other characters as they are."""
    codes = np.zeros(256, np.uint32)
    codes[128:] = np.arange(128, 256)
    for k in range(26):
        codes[ord("a") + k] = codes[ord("A") + k] = k + 1
    return codes


CODES = _codes()


def _subwords(text: np.ndarray, size: int) -> np.ndarray:
    """Buckets of all subwords of ``size`` bytes, by start."""
    codes = CODES[text]
    if len(codes) < size:
        return np.zeros(0, np.intp)
    value = codes[:len(codes) - size + 1] + np.uint32(size << 8)
    for k in range(1, size):
        value = value * np.uint32(0x01000193) + codes[k:len(codes) - size + 1 + k]
    return ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Per subword bucket and language the embedding's share of the logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        totals, counts = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for size in SUBWORDS:
            ids = _subwords(text, size)
            starts = np.minimum(offsets[:-1], len(ids))
            ends = np.clip(offsets[1:] - size + 1, starts, len(ids))
            counts += ends - starts
            for k in range(len(self.languages)):
                totals[:, k] += sums(self.table[k][ids], starts, ends)
        return totals / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(text, offsets) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """At most ``per_language`` labelled texts of each language; of a longer text, ``SAMPLE_CHARS`` from anywhere in it."""
    usable = docs.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= per_language).select("doc_id", "lang"))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    stretch = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    rows = usable.select("doc_id", "lang", stretch).join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
    return [(r.text, r.lang) for r in rows.orderBy("doc_id", "text").limit(
        per_language * max(1, chosen.select("lang").distinct().count())).collect()]


def train(sample: list[tuple[str, str]], epochs: int = 4, rate: float = 1.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on snippets; every fifth text calibrates instead."""
    if not sample:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1))
    languages = sorted({lang for _, lang in sample})
    draw = np.random.default_rng(seed)
    sample = [sample[k] for k in draw.permutation(len(sample))]
    embeddings = draw.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights, bias = draw.normal(0, 0.5, (WIDTH, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)

    snippets = []
    for k, (text, lang) in enumerate(sample):
        data = np.frombuffer(text.encode(), np.uint8)
        for _ in range(4 if k % 5 or len(sample) < 5 else 0):
            length = int(draw.integers(12, 240))
            start = int(draw.integers(0, max(1, len(data) - length)))
            part = data[start:start + length]
            snippets.append((np.concatenate([_subwords(part, size) for size in SUBWORDS]), languages.index(lang)))
    snippets = [x for x in snippets if len(x[0])]
    steps, done = max(1, epochs * (len(snippets) // 32 + 1)), 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(snippets)), len(snippets) // 32 + 1):
            if not len(batch):
                continue
            parts, labels = [snippets[k][0] for k in batch], np.array([snippets[k][1] for k in batch])
            sizes = np.array([len(p) for p in parts])
            ids = np.concatenate(parts)
            average = np.add.reduceat(embeddings[ids], np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32)
            error = _softmax(average @ weights + bias).astype(np.float32)
            error[np.arange(len(batch)), labels] -= 1
            step = np.float32(rate * (1 - done / steps))
            shares = (error @ weights.T) / sizes[:, None].astype(np.float32)
            weights -= step * (average.T @ error) / len(batch)
            bias -= step * error.mean(axis=0)
            np.subtract.at(embeddings, ids, step * 8 * np.repeat(shares, sizes, axis=0))
            done += 1
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias.astype(np.float64))
    return _calibrated(model, sample[::5])


def _calibrated(model: LanguageModel, held: list[tuple[str, str]]) -> LanguageModel:
    """Temperature of least log loss, and the rejection limit that few right answers fall below."""
    if len(held) < 20:
        return model
    data = [text.encode() for text, _ in held]
    logits = model.logits(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    labels = np.array([model.languages.index(lang) for _, lang in held])
    losses = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), labels] + 1e-9).mean()
              for t in np.geomspace(0.25, 4, 17)}
    temperature = float(min(losses, key=losses.get))
    best = _softmax(logits / temperature)
    right = best.max(axis=1)[best.argmax(axis=1) == labels]
    limit = min(0.5, 0.9 * float(np.quantile(right, FALSE_REJECTS))) if len(right) else 0.0
    return LanguageModel(model.languages, model.table, model.bias, temperature, limit)


def _has_letter(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    codes = CODES[text]
    found = sums((codes > 0) & (codes <= 26), offsets[:-1], offsets[1:]) > 0
    for k in np.flatnonzero(~found & (sums(codes > 26, offsets[:-1], offsets[1:]) > 0)):
        found[k] = any(map(str.isalpha, text[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its calibrated probability) and ``rejected``.

    Whole texts are read.  A text that is null, empty or without any letter is
    ``und`` with score 0 and rejected.  Null labels never take part in
    training.  Columns of the same names are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def compute(column: pa.Array) -> list:
        predicted, scores = np.full(len(column), len(names) - 1), np.zeros(len(column))
        for first, text, offsets in slices(column):
            chances, letters = model.probabilities(text, offsets), _has_letter(text, offsets)
            rows = slice(first, first + len(letters))
            predicted[rows] = np.where(letters, chances.argmax(axis=1), len(names) - 1)
            scores[rows] = np.where(letters, chances.max(axis=1), 0.0).round(6)
        rejected = (predicted == len(names) - 1) | (scores < model.reject_below)
        return [pa.array(names[predicted], pa.string()), scores, rejected]

    return with_text_columns(docs, text_col, "lang_pred string, score double, rejected boolean", compute, keep)
