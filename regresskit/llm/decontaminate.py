"""Find benchmark items inside documents by BM25 retrieval with block-max pruning.

The test items form an inverted index, and every passage of every document is a
query against it. Postings are grouped into blocks of items that know their highest
score for each term. The block maxima of a passage's terms add up to a bound, and
only blocks whose bound reaches the threshold are scored item by item, so nothing
above the threshold is missed. Retrieved items count as leaked if the passage also
repeats the wording of the question and that of the answer.

An item's score is relative to the score that the item gets for its own text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.llm.rows import text_of

K1, B = 1.2, 0.75
#: Items are retrieved from this share of the score of their own text.
RETRIEVED = 0.6
#: Items of one block share their maxima.
BLOCK = 4
#: Terms that together add no more than this to any item are left to the exact scores.
SLACK = 0.1
#: Wording is compared in runs of so many words; an item with fewer words is one run.
SHINGLE = 5
#: Items with fewer words are no more than a word that any text may hold.
SHORTEST = 2
#: Shares of an item's shingles, and of those of its question and its answer, that a leak repeats.
WHOLE_OVERLAP, PART_OVERLAP = 0.8, 0.5
#: The last words of an item, in this share, are its answer if the table does not tell them apart.
ANSWER = 0.25
#: Items of one index; larger benchmarks are searched with one index after another.
INDEX_ITEMS = 20_000
#: Words looked at together.
HELD = 400_000
WORDS = re.compile(r"[^\W_]+")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def words_of(text: str) -> list[str]:
    """Runs of letters and digits in lower case; in scripts without spaces, each character is a word."""
    text = text.lower()
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    return WORDS.findall(text)


def shingles(words: list[str], size: int = SHINGLE) -> set[str]:
    return {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


class ItemIndex:
    """Inverted index of (item_id, question, answer) rows."""

    def __init__(self, items: list[tuple]):
        texts = []
        for item_id, question, answer in items:
            words, last = words_of(question or ""), words_of(answer or "")
            if not last:
                cut = len(words) - max(1, int(len(words) * ANSWER))
                words, last = words[:cut], words[cut:]
            if len(words) + len(last) >= SHORTEST:
                texts.append((item_id, words, last))
        self.items = texts
        self.length = max((len(q) + len(a) for _, q, a in texts), default=1)
        counts = [Counter(q + a) for _, q, a in texts]
        held = Counter(t for c in counts for t in c)
        mean = np.mean([sum(c.values()) for c in counts]) if counts else 1
        self.scores: list[dict[int, float]] = []
        self.terms = {t: i for i, t in enumerate(held)}
        for c in counts:
            norm = K1 * (1 - B + B * sum(c.values()) / mean)
            own = {
                self.terms[t]: np.log1p((len(texts) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                for t, n in c.items()
            }
            total = sum(own.values())
            self.scores.append({t: s / total for t, s in own.items()})
        best: dict[tuple[int, int], float] = {}
        for item, own in enumerate(self.scores):
            for t, s in own.items():
                best[t, item // BLOCK] = max(best.get((t, item // BLOCK), 0), s)
        highest = np.zeros(len(held) + 1)
        for (t, _), s in best.items():
            highest[t] = max(highest[t], s)
        order = np.argsort(highest)
        self.minor = np.zeros(len(held) + 1, dtype=bool)
        self.minor[order[np.cumsum(highest[order]) <= SLACK]] = True
        postings = sorted((t, block, s) for (t, block), s in best.items() if not self.minor[t])
        self.starts = np.searchsorted([t for t, _, _ in postings], np.arange(len(held) + 2))
        self.blocks = np.array([b for _, b, _ in postings], dtype=np.int64)
        self.maxima = np.array([s for _, _, s in postings])
        self.n_blocks = -(-len(texts) // BLOCK)

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of every item that a text leaks."""
        waiting, held = [], 0
        for at, text in enumerate(texts):
            words = words_of(text)
            for start in range(0, max(len(words) - self.length, 1), HELD):
                part = words[start : start + HELD + self.length]
                waiting.append((at, part))
                held += len(part)
                if held >= HELD:
                    yield from self.search(waiting)
                    waiting, held = [], 0
        yield from self.search(waiting)

    def search(self, parts: list[tuple[int, list[str]]]) -> Iterator[tuple[int, int, float, float, float]]:
        """Bounds for half passages of ``length`` words; an item lies in two neighbouring halves at most."""
        if not parts or not self.items:
            return
        none, find = len(self.terms), self.terms.get
        halves = np.cumsum([0, *(len(words) // self.length + 2 for _, words in parts)])
        terms = np.fromiter((find(w, none) for _, words in parts for w in words), np.int64)
        sizes = [len(words) for _, words in parts]
        place = np.arange(len(terms)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        half = np.repeat(halves[:-1], sizes) + place // self.length
        counts = self.starts[terms + 1] - self.starts[terms]
        counts[terms == none] = 0
        hits = np.flatnonzero(counts)
        pair = np.unique(half[hits] * (none + 1) + terms[hits])
        half, terms = pair // (none + 1), pair % (none + 1)
        counts = self.starts[terms + 1] - self.starts[terms]
        posting = np.arange(counts.sum()) + np.repeat(self.starts[terms] - np.cumsum(counts) + counts, counts)
        cells = np.repeat(half, counts) * self.n_blocks + self.blocks[posting]
        cell, where = np.unique(cells, return_inverse=True)
        bound = np.bincount(where, self.maxima[posting])
        # A half whose next one has no hits in the block still pairs with it, as does the reverse.
        first = np.unique(np.concatenate([cell, cell - self.n_blocks]))
        first = first[first >= 0]
        both = np.zeros(len(first))
        for shift in (0, self.n_blocks):
            at = np.minimum(np.searchsorted(cell, first + shift), len(cell) - 1)
            both += np.where(cell[at] == first + shift, bound[at], 0)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for c in first[both >= RETRIEVED - SLACK].tolist():
            part = int(np.searchsorted(halves, c // self.n_blocks, side="right")) - 1
            at, words = parts[part]
            start = (c // self.n_blocks - halves[part]) * self.length
            passage = words[start : start + 2 * self.length]
            present = {find(w) for w in passage}
            for item in range(c % self.n_blocks * BLOCK, min((c % self.n_blocks + 1) * BLOCK, len(self.items))):
                score = sum(s for t, s in self.scores[item].items() if t in present)
                if score >= RETRIEVED and (overlap := self.overlap(item, passage)):
                    found[at, item] = max(found.get((at, item), (0, 0, 0)), (score, *overlap))
        for (at, item), what in found.items():
            yield at, item, *what

    def overlap(self, item: int, passage: list[str]) -> tuple[float, float] | None:
        """Shares of the question's and of the answer's wording in a passage, if they make a leak."""
        _, question, answer = self.items[item]
        if len(question) + len(answer) < SHINGLE:
            run = question + answer
            return (1.0, 1.0) if " ".join(run) in shingles(passage, len(run)) else None
        there = shingles(passage)
        whole = shingles(question + answer)
        # Shingles that reach into the answer are its own; a short answer has no others.
        parts = shingles(question) or whole, shingles(question[1 - SHINGLE :] + answer) or whole
        shares = [len(p & there) / len(p) for p in parts]
        if len(whole & there) < WHOLE_OVERLAP * len(whole) or min(shares) < PART_OVERLAP:
            return None
        return shares[0], shares[1]


def item_indexes(benchmark: DataFrame, question: str = "text", answer: str | None = None) -> Iterator[ItemIndex]:
    """Indexes that cover the benchmark, each with about INDEX_ITEMS items."""
    rows = benchmark.select(
        F.col("item_id"), F.col(f"`{question}`").alias("q"), (F.col(f"`{answer}`") if answer else F.lit(None)).alias("a")
    )
    n = -(-benchmark.count() // INDEX_ITEMS)
    for k in range(n):
        yield ItemIndex([tuple(r) for r in rows.filter(F.pmod(F.xxhash64("item_id", "q"), F.lit(n)) == k).collect()])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, question: str = "text", answer: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    Columns: doc_id, item_id, score (BM25 relative to the item's own text),
    question_overlap and answer_overlap (shares of shingles). Without an ``answer``
    column an item's last words are its answer. Letter case, punctuation and white
    space do not matter. Items of two to four words leak where they stand as a whole.
    Null or empty texts leak nothing, nor do the items that ``short_items`` lists. Rows that repeat an id are searched one by one. Without documents or
    items the result is empty.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), text_of(text_column).alias("_text"))
    kinds = [t.dataType.simpleString() for t in (rows.schema["doc_id"], benchmark.schema["item_id"])]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, question, answer):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(shared.value.leaks(batch.column("_text").to_pylist()))
                ids = batch.column("doc_id").take(pa.array([x[0] for x in leaks], pa.int64()))
                items = pa.array([shared.value.items[x[1]][0] for x in leaks])
                shares = [pa.array([x[k] for x in leaks], pa.float64()) for k in (2, 3, 4)]
                if leaks:
                    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                    yield pa.RecordBatch.from_arrays([ids, items, *shares], names)

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def short_items(benchmark: DataFrame, question: str = "text", answer: str | None = None) -> DataFrame:
    """(item_id, words) of the benchmark items that are too short to be searched for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(words_of(t)) for t in batch.column("_text").to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), sizes], ["item_id", "words"])

    whole = F.concat_ws(" ", *[text_of(c) for c in (question, answer) if c])
    rows = benchmark.select("item_id", whole.alias("_text"))
    id_type = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"item_id {id_type}, words int").filter(F.col("words") < SHORTEST)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, question: str = "text", answer: str | None = None) -> DataFrame:
    """``docs`` without the rows whose text leaks an item; see ``find_leaks``."""
    for index in item_indexes(benchmark, question, answer):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaking = {x[0] for x in shared.value.leaks([t or "" for t in batch.column("text").to_pylist()])}
                yield batch.filter(pa.array([i not in leaking for i in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
