"""Text quality by pairwise ranking.

Each text is described by shares of character classes, word shapes and
repetition.  A Bradley-Terry model learns from pairs of a good and a bad text:
the chance that the good one wins is the logistic function of the difference
of their scores, and scores are linear in the features.  Every labelled text
meets several texts of the other label.  The score quantile that matches the
share of good labels becomes the threshold, so a quality of 0.5 or more means
"good".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.shared_tables import stored
from basketlake.llm.text_arrays import shingle_set, slices, sums, with_text_columns, word_codes, word_hashes
from basketlake.operators.sampling import pick_parents

# Texts of the other label that each labelled text is compared with.
MEETINGS = 4

CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "!?", "#$%&*@^~|<>{}[]_=+/\\"]
FEATURES = len(CLASSES) + 6


def features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; an empty text is all zeros."""
    starts, ends = offsets[:-1], offsets[1:]
    size = np.maximum(ends - starts, 1)
    columns = []
    for chars in CLASSES:
        member = np.zeros(256, bool)
        member[list(chars.encode())] = True
        columns.append(sums(member[text], starts, ends) / size)
    words, firsts = word_hashes(text, offsets, word_codes())
    counts = np.diff(firsts)
    distinct, runs, top = (np.zeros(len(counts)) for _ in range(3))
    for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
        if a < b:
            each = np.unique(words[a:b], return_counts=True)[1]
            distinct[k], top[k] = len(each) / (b - a), each.max() / (b - a)
            runs[k] = 1 - len(shingle_set(words[a:b], 3)) / max(1, b - a - 2)
    columns += [np.log1p(counts) / 10, counts / size, distinct, top, np.clip(runs, 0, 1),
                np.sqrt(np.clip(runs, 0, 1))]
    return np.where((ends > starts)[:, None], np.column_stack(columns), 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Linear scores, and the score and scale at which quality is 0.5."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    scale: float = 1.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.spread, -8, 8) @ self.weights

    def quality(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.scores(rows) - self.threshold) / self.scale, -30, 30)))


def _clear_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, quality`` without null labels and ids with contradicting labels."""
    return (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
            .filter("quality = other").select("doc_id", "quality"))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, quality, features`` of all labelled documents.

    Null labels, and ids with contradicting labels, are left out.
    """
    def compute(column: pa.Array) -> list:
        rows = [r.astype(np.float64) for _, text, offsets in slices(column) for r in features(text, offsets)]
        return [pa.array(rows, pa.list_(pa.float64()))]

    # Features are joined, not texts, and merged at every size: both sides grow with the documents.
    described = with_text_columns(docs, "text", "features array<double>", compute, ["doc_id"])
    return (described.join(_clear_labels(labels).hint("merge"), "doc_id").groupBy("doc_id", "quality")
            .agg(F.min("features").alias("features")))


def learn(docs: DataFrame, labels: DataFrame, meetings: int = MEETINGS) -> QualityModel:
    """The model of all labelled documents."""
    return train(stored(labelled_features(docs, labels), "labelled-features"), meetings)


def _meet(texts: DataFrame, others: DataFrame, meetings: int) -> DataFrame:
    """Each of ``texts`` with ``meetings`` evenly drawn ``others``."""
    drawn = (texts.select("doc_id", "scaled", F.explode(F.sequence(F.lit(1), F.lit(meetings))).alias("meeting"))
             .withColumn("draw", F.xxhash64("doc_id", "meeting")))
    return pick_parents(drawn, "draw", others.select(F.col("doc_id").alias("other_id"), F.col("scaled").alias("other")), "other_id", ["other"])


def train(known: DataFrame, meetings: int = MEETINGS) -> QualityModel:
    """Fit logistic regression on the differences of (good, bad) pairs; every row of ``known`` is in some."""
    places = range(FEATURES)
    sums_by_label = known.groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.avg(F.col("features")[k]) for k in places]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("features")[k]) for k in places]).alias("deviation")).collect()
    found = {r.quality: r for r in sums_by_label}
    if len(found) < 2:
        fixed = -1.0 if 0 in found else 1.0
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), -fixed)
    centre, spread = np.array(found[1].mean), np.array(found[1].deviation) + 0.01

    def scaled(k: int) -> Column:
        return F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (F.col("features")[k] - float(centre[k])) / float(spread[k])))

    rows = known.select("doc_id", "quality", F.array(*[scaled(k) for k in places]).alias("scaled"))
    good, bad = rows.filter("quality = 1"), rows.filter("quality = 0")
    pairs = []
    for texts, others, sign in ((good, bad, 1), (bad, good, -1)):
        met = _meet(texts, others, meetings)
        # Half of the differences are turned round, so that both outcomes occur.
        side = (2 * F.pmod(F.xxhash64("draw"), F.lit(2)) - 1).cast("double")
        gap = F.zip_with("scaled", "other", lambda a, b: (a - b) * sign)
        pairs.append(met.select(((side + 1) / 2).alias("label"), array_to_vector(F.transform(gap, lambda g: g * side)).alias("features")))
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.002).fit(pairs[0].unionByName(pairs[1]))
    weights = fitted.coefficients.toArray()

    score = sum((F.col("scaled")[k] * float(weights[k]) for k in places), F.lit(0.0))
    n_bad, n = found[0].n, found[0].n + found[1].n
    # The scores on both sides of the cut, at most a millionth of all rows away from it.
    cut = F.percentile_approx("score", [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 1_000_000)
    seen = rows.select(score.alias("score")).agg(cut.alias("cut"), F.stddev_pop("score").alias("deviation")).first()
    return QualityModel(centre, spread, weights, float(np.mean(seen.cut)), float(max(seen.deviation / 4, 1e-6)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from 0.5 on).

    Whole texts are read; a null text scores as an empty one.  Columns of the
    same names are replaced.
    """
    def compute(column: pa.Array) -> list:
        parts = [model.quality(features(text, offsets)) for _, text, offsets in slices(column)]
        score = np.concatenate([np.zeros(0), *parts])
        return [score, (score >= 0.5).astype(np.int32)]

    return with_text_columns(docs, text_col, "score double, predicted int", compute, keep)
