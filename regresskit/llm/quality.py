"""Text quality scores: kernel ridge regression on document statistics, then calibration.

Each text is reduced to a few statistics. Random Fourier features of these
approximate a Gaussian kernel, so that ridge regression on the features is kernel
ridge regression on the statistics, at the price of a linear fit: every partition
adds up its normal equations and the driver solves their sum. Isotonic regression on
rows kept apart from the fit then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regresskit.llm.rows import class_sizes, held_out, labelled_sample, text_of, unused
from regresskit.session import materialize

#: Labelled documents of each class that the model is fitted on, about, if there are more.
TRAINING_ROWS = 100_000
#: Random features, width of the kernel in standard deviations, ridge penalty per row.
FEATURES = 256
WIDTH = 6.0
PENALTY = 1e-5
#: One row in so many calibrates the scores instead of fitting them.
CALIBRATION = 4
#: Partitions that the sample is fitted on; each sends one matrix to the driver.
PARTS = 16
#: Weight of the raw score, which keeps documents on one step of the calibration in order.
ORDER = 1e-3

SIGNS = b".,;:!?'\"()-|#$%&*@/\\<>{}[]_=+~^`"
SEPARATORS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def statistics(text: str) -> np.ndarray:
    """Length, make-up and repetition of a text, as one vector."""
    raw = text.encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    counts = np.bincount(data, minlength=256) / max(len(data), 1)
    breaks = np.flatnonzero(np.concatenate([[True], SEPARATORS[data], [True]]))
    lengths = np.diff(breaks) - 1
    lengths = lengths[lengths > 0]
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    return np.array(
        [
            np.log1p(len(data)),
            lengths.mean() if len(lengths) else 0,
            lengths.std() if len(lengths) else 0,
            np.log1p(lengths.max()) if len(lengths) else 0,
            counts[65:91].sum(),
            counts[97:123].sum(),
            counts[48:58].sum(),
            counts[128:].sum(),
            counts[SEPARATORS].sum(),
            np.log1p(len(words) / n_lines),
            len(set(words)) / n_words,
            len(set(lines)) / n_lines,
            *np.sqrt(counts[list(SIGNS)] * len(data) / n_words),
        ]
    )


N_STATISTICS = 12 + len(SIGNS)


@dataclass
class QualityModel:
    """Scaling of the statistics, random projection, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        directions = rng.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.raw(stats)
        return (1 - ORDER) * np.interp(raw, *self.steps) + ORDER * np.clip((raw + 1) / 3, 0, 1)


def document_statistics(docs: DataFrame, keep: list[Column], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` and the array ``_stats`` of each document, written once."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(text.as_py()) for text in batch.column("_text")]
            flat = pa.array(np.concatenate([*stats, np.zeros(0)]), pa.float64())
            ends = pa.array(np.arange(len(stats) + 1) * N_STATISTICS, pa.int32())
            names = [*batch.schema.names[:-1], "_stats"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, flat)], names)

    rows = docs.select(*keep, text_of(text_column).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return materialize(rows.mapInArrow(reduce, ", ".join([*fields, "_stats array<double>"])), "document-statistics")


def stats_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a sample of ``labels.quality`` with about TRAINING_ROWS documents of each class at most.

    ``stats`` has doc_id and _stats. Held-out ids are never used. Sampled rows are
    weighted so that classes count with their share among all labels, and a score means
    the same on a corpus of any size. Without labelled documents every score is near 0.5.
    """
    sizes = class_sizes(labels, "quality")
    sample = labelled_sample(labels, "quality", TRAINING_ROWS, sizes)
    rows = materialize(
        stats.join(sample, F.col("doc_id") == F.col("_labelled"))
        .select("_label", "_stats", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0).alias("_later"))
        .repartition(PARTS),
        "quality-sample",
    )
    fitted = rows.filter("not _later")
    columns = [F.col("_stats")[i] for i in range(N_STATISTICS)]
    moments = fitted.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.append(np.zeros(FEATURES), 0.5))
    model = QualityModel(
        np.array(moments[:N_STATISTICS]), np.maximum(moments[N_STATISTICS:], 1e-3), np.zeros(FEATURES + 1)
    )

    weights = np.maximum(np.array(sizes) / TRAINING_ROWS, 1.0)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(stats_matrix(batch))
            label = batch.column("_label").to_numpy(zero_copy_only=False)
            total += (x * weights[label][:, None]).T @ np.column_stack([x, label])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    sums = sum(np.frombuffer(r.sums) for r in fitted.mapInArrow(equations, "sums binary").toLocalIterator())
    sums = sums.reshape(FEATURES + 1, FEATURES + 2)
    n = sums[-1, -2]
    model.weights = np.linalg.solve(sums[:, :-1] + PENALTY * n * np.eye(FEATURES + 1), sums[:, -1])

    scored = rows.filter("_later").mapInArrow(with_scores(model.raw, ["_label"]), "_label int, score double")
    if scored.isEmpty():
        return model
    scored = scored.withColumn("_weight", F.when(F.col("_label") == 1, float(weights[1])).otherwise(float(weights[0])))
    steps = IsotonicRegression(featuresCol="score", labelCol="_label", weightCol="_weight").fit(scored)
    model.steps = (steps.boundaries.toArray(), steps.predictions.toArray())
    return model


def with_scores(score, names: list[str]):
    """For mapInArrow: the columns ``names`` and the score of each row's statistics."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(stats_matrix(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), scores], [*names, "score"])

    return apply


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Fits on ``labels`` first. Null texts count as empty and are scored like all others.
    """
    ids = [F.col(f"`{id_column}`").alias("doc_id"), held_out(id_column).alias("held_out")]
    stats = document_statistics(docs, ids, text_column)
    model = fit_quality(stats, labels.withColumnRenamed(id_column, "doc_id"))
    id_type = stats.schema["doc_id"].dataType.simpleString()
    scored = stats.mapInArrow(
        with_scores(model.score, ["doc_id", "held_out"]), f"doc_id {id_type}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; all other rows stay as they are.

    Only the labelled sample is needed to fit, so its statistics are computed first
    and all texts are then scored in one pass.
    """
    sizes, own = class_sizes(labels, "quality", id_column), unused(docs, "_labelled")
    sample = labelled_sample(labels, "quality", TRAINING_ROWS, sizes, id_column).select(F.col("_labelled").alias(own))
    known = docs.join(sample, F.col(f"`{id_column}`") == F.col(own), "left_semi")
    stats = document_statistics(known, [F.col(f"`{id_column}`").alias("doc_id")], text_column)
    model = fit_quality(stats, labels.withColumnRenamed(id_column, "doc_id"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([statistics(text.as_py() or "") for text in batch.column(text_column)])
            yield batch.filter(pa.array(model.score(stats.reshape(-1, N_STATISTICS)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
