"""Quality of documents by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics (how much of it is letters, capitals
or symbols, how often words repeat), transformed to be roughly normal. For
each class, mean and covariance of the labelled texts are summed up by Spark;
the covariance is shrunk towards its diagonal so that it can be inverted. A
text's score is the logistic of the difference between the two classes' log
densities, whose Mahalanobis distances use the Cholesky factors found once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.texts import map_texts, read_table
from kelp.sources.outputs import materialize

STATISTICS = (
    "length",
    "word_length",
    "capitals",
    "symbols",
    "digits",
    "symbol_words",
    "repeats",
    "distinct",
    "stops",
)

_LOWER = bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"!#$%&*+/<=>?@[\\]^_`{|}~"


def _log_odds(part: float, whole: float, usual: float) -> float:
    """Log odds of a share, drawn towards the usual share of prose the shorter the text is."""
    return math.log((part + 20 * usual) / (whole - part + 20 * (1 - usual)))


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS``; finite for every text, the empty one included."""
    data = text.encode()
    words = text.split()
    n, letters = len(words), len(data) - len(data.translate(None, _LOWER + _UPPER))
    capitals = len(data) - len(data.translate(None, _UPPER))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    digits = len(data) - len(data.translate(None, _DIGITS))
    repeats = sum(map(str.__eq__, words, words[1:]))
    marked = sum(not w[-1].isalnum() and w[-1] not in ".,;:" for w in words)
    dots = text.count(".")
    return (
        math.log1p(len(text)),
        math.log((len(text) + 120) / (n + 20)),
        _log_odds(capitals, letters, 0.03),
        _log_odds(symbols, len(data), 0.001),
        _log_odds(digits, len(data), 0.002),
        _log_odds(marked, n, 0.01),
        _log_odds(repeats, n, 0.01),
        _log_odds(len(set(words)), n, 0.8),
        _log_odds(dots, n + dots, 0.1),
    )


def statistics_of(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and one column per statistic of each whole text."""

    def start():
        return lambda texts: list(zip(*map(text_statistics, texts)))

    return map_texts(documents, id_col, text_col, ", ".join(f"{s} double" for s in STATISTICS), start)


@dataclass(frozen=True)
class Discriminant:
    """Mean, inverse Cholesky factor and log weight of classes 0 and 1."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [
            offset - 0.5 * (((rows - mean) @ white.T) ** 2).sum(axis=1)
            for mean, white, offset in zip(self.means, self.whitening, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, label_col: str, shrinkage: float = 0.05, ridge: float = 1e-3) -> Discriminant | None:
    """Fit the two classes to all rows of ``labelled`` by sums that Spark makes.

    ``shrinkage`` is the weight of the diagonal in each covariance and
    ``ridge`` is added to every variance. Only the sums reach the driver. None
    if a class has no rows.
    """
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
    sums = (
        labelled.groupBy(F.col(label_col).cast("int").alias("class"))
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.avg(s) for s in STATISTICS)).alias("means"),
            F.array(*(F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs)).alias("covariances"),
        )
        .where("class in (0, 1)")
        .orderBy("class")
        .collect()
    )
    if len(sums) < 2:
        return None
    whitening, offsets = [], []
    for row in sums:
        covariance = np.zeros((len(STATISTICS),) * 2)
        for (i, j), value in zip(pairs, row.covariances):
            covariance[i, j] = covariance[j, i] = value
        diagonal = np.diag(np.diag(covariance) + ridge)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + ridge * np.eye(len(covariance)))
        whitening.append(np.linalg.inv(factor))
        offsets.append(math.log(row.n) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array([r.means for r in sums]), np.array(whitening), np.array(offsets))


def score(statistics: DataFrame, model: Discriminant | None, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score double``, the probability of class 1; 0.5 without a model."""
    if model is None:
        return statistics.select(id_col, F.lit(0.5).alias("score"))
    rows = statistics.select(id_col, *STATISTICS)

    def run(batches):
        for batch in batches:
            values = np.column_stack([batch.column(i + 1).to_numpy() for i in range(len(STATISTICS))])
            scores = pa.array(model.scores(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_col, "score"])

    kind = statistics.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double")


def classify(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col`` and ``score`` of every document, with the model fitted to ``labels``.

    ``labels`` names each text once with 0 or 1; a null label is ignored. The
    statistics are computed once and kept in the checkpoint folder. Null and
    empty texts are scored like any other; repeated rows get equal scores.
    """
    statistics = materialize(statistics_of(documents, id_col, text_col))
    known = labels.select(F.col(id_col), F.col(label_col).alias("label_"))
    return score(statistics, fit(statistics.join(known, id_col), "label_"), id_col)


def held_out(column: str = "doc_id"):
    """Whether a document is kept out of learning: one in three, by its identifier."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    scored = classify(read_table(spark, source_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
