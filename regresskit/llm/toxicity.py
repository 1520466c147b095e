"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, a text the average of its words. The
n-gram vectors and the softmax on top are trained together, so a misspelling that
was never seen is placed by the n-grams that it shares with known words. As all is
linear after training, a word's part of the result is one number, which tasks
compute once for each word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.llm.pieces import PieceSums, lists_of_pieces
from regresskit.llm.rows import class_sizes, held_out, labelled_sample, text_of

#: Labelled documents of each class that the model is trained on, about, if there are more.
TRAINING_ROWS = 2_500
BUCKETS = 1 << 17
DIMENSIONS = 4
GRAMS = (3, 4, 5)
BATCH = 64
#: Training steps, and passes over a small sample at most.
STEPS = 900
EPOCHS = 40
STEP = 0.5
WORDS = re.compile(r"[^\W_]+")


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams of all words, one after another, and how many each word has.

    Words are enclosed in marks, so that n-grams at their ends differ from those inside.
    """
    points = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], dtype=np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    place = np.arange(len(points))
    hashed = np.zeros(len(points), dtype=np.uint64)
    buckets, owners = [], []
    word = np.repeat(np.arange(len(words)), sizes)
    for n in range(1, max(GRAMS) + 1):
        shifted = np.append(points[n - 1 :], np.zeros(n - 1, dtype=np.uint64))
        hashed = (hashed ^ shifted) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        if n in GRAMS:
            inside = place + n <= ends
            buckets.append((hashed[inside] % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(word[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.bincount(owner, minlength=len(words))


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights: the mean over its words of the mean over their n-grams."""
    words = WORDS.findall(text.lower())
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    distinct, times = np.unique(words, return_counts=True)
    buckets, counts = subwords(distinct.tolist())
    weights = np.bincount(buckets, np.repeat(times / counts, counts), minlength=BUCKETS) / len(words)
    found = np.flatnonzero(weights)
    return found.astype(np.int32), weights[found].astype(np.float32)


@dataclass
class SubwordModel:
    """``values`` holds the log-odds that each bucket adds, ``bias`` those of a text without words."""

    values: np.ndarray
    bias: float

    def word_values(self, words: list[str]) -> np.ndarray:
        buckets, counts = subwords(words)
        return np.bincount(np.repeat(np.arange(len(words)), counts), self.values[buckets], minlength=len(words)) / counts

    def scorer(self) -> Callable[[Iterable[str]], np.ndarray]:
        """A function that gives the probability of class 1 for each text."""
        parts = PieceSums(lambda text: lists_of_pieces(WORDS, text.lower()), self.word_values)

        def score(texts: Iterable[str]) -> np.ndarray:
            sums, sizes = map(np.array, parts(texts))
            return 1 / (1 + np.exp(-np.clip(self.bias + sums / np.maximum(sizes, 1), -50, 50)))

        return score


def log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, prior: float, seed: int = 0) -> SubwordModel:
    """Fit embeddings and softmax together with AdaGrad; ``prior`` is the share of class 1 outside the sample."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    top = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = [np.full_like(x, 1e-8) for x in (embed, top, bias)]
    batches = max(1, len(bags) // BATCH)
    for _ in range(min(EPOCHS, -(-STEPS // batches))):
        for rows in np.array_split(rng.permutation(len(bags)), batches):
            index = np.concatenate([bags[i][0] for i in rows])
            weight = np.concatenate([bags[i][1] for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            used, where = np.unique(index, return_inverse=True)
            mean = np.stack(
                [np.bincount(owner, weight * embed[index, d], minlength=len(rows)) for d in range(DIMENSIONS)], 1
            )
            logits = mean @ top + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            back = error @ top.T
            pull = np.stack([np.bincount(where, weight * back[owner, d]) for d in range(DIMENSIONS)], 1)
            for x, square, at, slope in zip(
                (embed, top, bias), squares, (used, slice(None), slice(None)), (pull, mean.T @ error, error.sum(0)), strict=True
            ):
                square[at] += slope**2
                x[at] -= STEP * slope / np.sqrt(square[at])
    shift = log_odds(prior) - log_odds(labels.mean())
    return SubwordModel(embed @ (top[:, 1] - top[:, 0]), float(bias[1] - bias[0] + shift))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SubwordModel:
    """Train on a sample of ``labels.toxic`` with about TRAINING_ROWS documents of each class at most.

    Only ids that are not held out are used, and one text of each. Without documents of
    both classes, every text gets the share of class 1 as its score, or 0.5 if there are
    no labels.
    """

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bag(text.as_py()) for text in batch.column("_text")]
            arrays = [batch.column("_label"), batch.column("_place"), pa.array([b for b, _ in found]), pa.array([w for _, w in found])]
            yield pa.RecordBatch.from_arrays(
                [a.cast(t) for a, t in zip(arrays, (pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.float32())), strict=True)],
                ["label", "place", "buckets", "weights"],
            )

    sample = labelled_sample(labels, "toxic", TRAINING_ROWS, class_sizes(labels, "toxic", id_column), id_column)
    ids = docs.select(F.col(f"`{id_column}`").alias("_id"), text_of(text_column).alias("_text"))
    known = ids.join(F.broadcast(sample), F.col("_id") == F.col("_labelled"))
    texts = known.groupBy("_id", "_label").agg(F.min("_text").alias("_text")).select("_label", F.xxhash64("_id").alias("_place"), "_text")
    rows = texts.mapInArrow(bags, "label int, place long, buckets array<int>, weights array<float>").toArrow()
    shares = labels.filter(F.col(f"`{id_column}`").isNotNull() & ~held_out(id_column)).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    truth = rows["label"].to_numpy()
    if len(set(truth.tolist())) < 2:
        return SubwordModel(np.zeros(BUCKETS), log_odds(0.5 if shares is None else shares))
    order = np.lexsort((rows["place"].to_numpy(), truth))
    parts = [(b.values.to_numpy(), w.values.to_numpy()) for b, w in zip(rows["buckets"], rows["weights"], strict=True)]
    return train([parts[i] for i in order], truth[order], shares)


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Null texts count as empty; texts without words get the model's bias as score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            scores = pa.array(scorer(text.as_py() for text in batch.column("_text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

    rows = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), held_out(id_column).alias("held_out"), text_of(text_column).alias("_text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {id_type}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
