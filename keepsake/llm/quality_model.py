"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Both classes are
normal densities with their own shrunken covariance; the score is the
probability of the good class, from the difference of their log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read, stored
from keepsake.llm.textstats import count_of, repeated_words, word_chars

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))

#: Weight of the pooled covariance in each class's own, and of its mean variance on the diagonal.
POOLED = 0.1
ROUND = 0.02
#: Least score of a good document.
GOOD_SCORE = 0.3
#: Labelled ids that a filter learns from at most; few enough to send to every executor.
MOST_EXAMPLES = 20_000


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole text; rates are smoothed, so an empty text has defined ones."""
    data = text or b""
    words = data.split()
    n = len(words)
    upper, lower = count_of(data, UPPER), count_of(data, LOWER)
    doubled = sum(map(bytes.__eq__, words, words[1:]))

    def rate(k: float, of: float) -> float:
        return log((k + 0.5) / (of + 5))

    return [
        rate(count_of(data, b"#*$%&<>"), n),
        rate(data.count(b"|"), n),
        rate(count_of(data, b"!?"), n),
        rate(count_of(data, b".,;:"), n),
        rate(count_of(data, DIGITS), n),
        rate(upper, upper + lower),
        rate(doubled, n),
        rate(repeated_words(words), n),
        log((word_chars(data) + 5) / (n + 1)),
    ]


N_STATISTICS = len(statistics(None))


def text_statistics(text: Column) -> Column:
    """The statistics of whole texts as a column of arrays."""

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return run.asNondeterministic()(text.cast("binary"))


@dataclass(frozen=True)
class QuadraticModel:
    """Two normal densities, each with the inverse Cholesky factor of its covariance."""

    means: np.ndarray
    factors: np.ndarray
    log_weights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``."""
        density = [
            w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
            for m, f, w in zip(self.means, self.factors, self.log_weights)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))

    def score(self, x: Column) -> Column:
        """The probability as a column, from a column of statistics."""

        @F.arrow_udf("double")
        def run(rows: pa.Array) -> pa.Array:
            return pa.array(self.probability(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)))

        return run.asNondeterministic()(x)


def fit(examples: DataFrame, x: str = "x", label: str = "label") -> QuadraticModel:
    """Fit both classes on all examples; only sums leave Spark.

    With fewer than two examples of a class both densities are the same, so
    every document scores the smoothed share of class 1.
    """
    d = N_STATISTICS
    at = [F.col(x)[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.count("*"), *map(F.sum, at), *(F.sum(at[i] * at[j]) for i, j in pairs)]
    found = {r[0]: r[1:] for r in examples.where(F.col(label).isin(0, 1)).groupBy(label).agg(*sums).collect()}
    n = np.array([found[k][0] if k in found else 0 for k in (0, 1)], float)
    weights = np.log((n + 1) / (n.sum() + 2))
    if n.min() < 2:
        return QuadraticModel(np.zeros((2, d)), np.array([np.eye(d)] * 2), weights)
    means, scatter = [], []
    for k in (0, 1):
        mean = np.array(found[k][1 : d + 1]) / n[k]
        square = np.zeros((d, d))
        for (i, j), value in zip(pairs, found[k][d + 1 :]):
            square[i, j] = square[j, i] = value
        means.append(mean)
        scatter.append(square - n[k] * np.outer(mean, mean))
    pooled = sum(scatter) / n.sum()
    factors = []
    for k in (0, 1):
        cov = (1 - POOLED) * scatter[k] / n[k] + POOLED * pooled
        cov = (1 - ROUND) * cov + ROUND * (np.trace(cov) / d + 1e-6) * np.eye(d)
        factors.append(np.linalg.inv(np.linalg.cholesky(cov)))
        weights[k] += np.log(np.diag(factors[k])).sum()
    return QuadraticModel(np.array(means), np.array(factors), weights)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents, by id, that never trains the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` outside the held-out fifth; ids with contradicting labels are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    one = known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
    return one.where("label = most").select("doc_id", "label")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` for every row of ``docs``.

    NULL texts score as empty ones; repeated rows are scored (and, if
    labelled, learned from) one by one; rows with a NULL id are scored only.
    """
    seen = docs.select("doc_id", text_statistics(F.col("text")).alias("x"))
    seen = stored(seen, "text-statistics")
    model = fit(seen.join(training_labels(labels), "doc_id"))
    scored = seen.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def good_documents(
    docs: DataFrame, examples: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES
) -> DataFrame:
    """The rows of ``docs`` that score as good, by a model fitted on the labelled ``examples``.

    Of more than ``most_examples`` labelled ids, a random sample of that size
    is learned from, the same in every run. Every row of ``docs`` is scored.
    """
    some = training_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    known = examples.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    model = fit(known.select("label", text_statistics(F.col("text")).alias("x")))
    score = model.score(text_statistics(F.col("text")))
    return docs.withColumn("__score", score).where(F.col("__score") >= GOOD_SCORE).select(*docs.columns)


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
