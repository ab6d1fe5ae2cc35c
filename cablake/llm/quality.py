"""Text quality by pairwise ranking.

A Bradley-Terry model gives every document a latent score such that the odds
of preferring document ``a`` to ``b`` are ``exp(score_a - score_b)``.  The
score is linear in features of the text, so its weights come from preference
pairs by logistic loss on feature differences.  A quantile of the training
scores then sets where documents are accepted.

The features are shares of byte classes, word shapes and repetition; nothing
but the text enters a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import slices, split_words, text_buffer
from cablake.runtime import broadcast_if_small, materialize

# ASCII marks other than letters, digits and white space: one class each.
_MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
_CLASSES = 5 + len(_MARKS)
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 3
_CLASS[[*range(33), 127]] = 4
_CLASS[_MARKS] = np.arange(5, _CLASSES)

# A document at this score or above is accepted.
ACCEPT = 0.3
# Labelled documents compared with each other in one group, how often each is
# compared at least, and how many of either kind a group gets.
GROUP, COMPARISONS, LEAST_OF_A_KIND = 2_000, 4, 50


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text."""
    buffer, offsets = text_buffer(column)
    out = np.zeros((len(column), _CLASSES + 6))
    for a, b in slices(offsets):
        part, at = buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        docs, rows = b - a, out[a:b]
        size = np.maximum(np.diff(at), 1)
        kind = np.repeat(np.arange(docs) * _CLASSES, np.diff(at)) + _CLASS[part]
        rows[:, :_CLASSES] = np.sqrt(np.bincount(kind, minlength=docs * _CLASSES).reshape(docs, -1) / size[:, None])
        words = split_words(part, at)
        n = np.maximum(np.diff(words.first), 1)
        length = (words.end - words.start).astype(float)
        mean = np.bincount(words.doc, length, docs) / n
        spread = np.bincount(words.doc, length**2, docs) / n - mean**2
        again, within = words.hash[1:] == words.hash[:-1], words.doc[1:] == words.doc[:-1]
        repeats = np.bincount(words.doc[1:][again & within], minlength=docs) / n
        order = np.lexsort((words.hash, words.doc))
        h, d = words.hash[order], words.doc[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
        kinds = np.bincount(d[new], minlength=docs) / n
        rows[:, _CLASSES:] = np.column_stack(
            [np.log1p(np.diff(words.first)), mean, np.sqrt(np.maximum(spread, 0)), np.sqrt(repeats), kinds, kinds * np.log1p(n)])
    return out


@dataclass
class QualityModel:
    """Weights of a fitted ranking; ``score`` is 0 to 1, ``ACCEPT`` at the
    quantile chosen in training."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.standard(rows) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(ACCEPT / (1 - ACCEPT)), -500, 500)))

    def column(self, text: Column) -> Column:
        """The score of a text column."""
        model = self

        @F.arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            return pa.array(model.score(features(column)), pa.float64())

        return quality_score(text)


def describe(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``good`` and ``features`` of every labelled document, stored.  Rows
    whose id or label is NULL are left out; of several labels for one id the
    lowest counts."""
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))

    @F.arrow_udf("array<double>")
    def described(column: pa.Array) -> pa.Array:
        return pa.array(list(features(column)), pa.list_(pa.float64()))

    rows = documents.select("doc_id", "text").join(broadcast_if_small(labelled), "doc_id")
    return materialize(rows.select(F.xxhash64("doc_id").alias("key"), (F.col("quality") > 0).alias("good"),
                                   described("text").alias("features")), "quality-features")


def compare(rows: DataFrame, best: int, worst: int, model: QualityModel) -> DataFrame:
    """Preference pairs of ``rows`` as feature differences: ``label`` tells whether
    the preferred document comes first.

    Documents are dealt into groups of about ``GROUP`` and compared within them,
    each at least ``COMPARISONS`` times.  When one kind is rare, its documents
    are shown to several groups, so that no group lacks it."""
    groups = -(-(best + worst) // GROUP)
    copies = [min(groups, -(-LEAST_OF_A_KIND * groups // count)) for count in (best, worst)]
    shown = F.explode(F.sequence(F.lit(1), F.when(F.col("good"), copies[0]).otherwise(copies[1])))
    dealt = rows.select("*", shown.alias("copy")).withColumn("group", F.pmod(F.xxhash64("key", "copy"), F.lit(groups)))

    def differences(group: pa.Table) -> pa.Table:
        x = model.standard(np.array(group["features"].to_pylist()))
        order = np.lexsort((x.sum(1), group["key"].to_numpy()))
        x, good = x[order], group["good"].to_numpy()[order]
        high, low = x[good], x[~good]
        turn, place = np.divmod(np.arange(COMPARISONS * len(x) * bool(len(high) and len(low))), max(len(high), len(low)))
        first = place % 2 == 0
        pairs = (high[(place + turn) % max(len(high), 1)] - low[place % max(len(low), 1)]) * np.where(first, 1, -1)[:, None]
        return pa.table({"label": pa.array(first.astype(float)), "difference": pa.array(list(pairs), pa.list_(pa.float64()))})

    return dealt.groupBy("group").applyInArrow(differences, "label double, difference array<double>")


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the ranking to all ``labels(doc_id, quality)`` of ``documents(doc_id,
    text)``.  With only one kind of label every document is accepted or rejected
    alike.  Only sums, weights and the threshold reach the driver."""
    rows = describe(documents, labels)
    counts = {row["good"]: row["count"] for row in rows.groupBy("good").count().collect()}
    best, worst = counts.get(True, 0), counts.get(False, 0)
    width = _CLASSES + 6
    if not best or not worst:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if worst else -1.0)
    spread = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("s")).first().s
    model = QualityModel(spread.mean.toArray(), spread.std.toArray() + 1e-3, np.zeros(width), 0.0)
    pairs = compare(rows, best, worst, model).select("label", array_to_vector("difference").alias("features"))
    model.weights = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3).fit(pairs).coefficients.toArray()

    @F.arrow_udf("double")
    def ranked(column: pa.Array) -> pa.Array:
        return pa.array(model.standard(np.array(column.to_pylist())) @ model.weights, pa.float64())

    # Between the last document to reject and the first to accept.
    ends = [worst / (best + worst), (worst + 1) / (best + worst)]
    model.threshold = float(np.mean(rows.select(F.percentile_approx(ranked("features"), ends, 100_000)).first()[0]))
    return model
