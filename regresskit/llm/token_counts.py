"""Token counts of byte-level BPE vocabularies, computed on arrays.

Texts are cut into pre-tokens. Each distinct pre-token of a batch becomes a row
of a ragged array of symbols. In every round, all rows apply their lowest-ranked
pair at the same time, at all of its places; rows without a ranked pair are done.
What is left is the number of tokens. Ranks make this equal to merging pair by
pair: a merged symbol only takes part in merges of a higher rank.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.llm.pieces import PieceSums, lists_of_pieces
from regresskit.llm.rows import text_of

#: How byte-level BPE vocabularies cut texts into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCounter:
    """Counts tokens under the merges of a vocabulary file in the JSON format of the tokenizers library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = dict(byte_symbols())
        pairs = []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs.append((ids[left], ids[right], ids.setdefault(left + right, len(ids))))
        left, right, made = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.pattern = regex.compile(PRE_TOKEN)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols left of each word."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        out = lengths.copy()
        symbols = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        row = np.repeat(np.arange(len(words)), lengths)
        none = len(self.keys)
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            ranked = (self.keys[at] == pair) & (row[:-1] == row[1:])
            rank = np.append(np.where(ranked, self.ranks[at], none), none)
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(row)))
            going = np.repeat(best < none, sizes)
            hit = (rank == np.repeat(best, sizes)) & (rank < none)
            # In "aaa", the pair "aa" is met twice; every second hit of such a chain is passed over.
            places = np.arange(len(hit))
            chain_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), places, 0))
            hit &= (places - chain_start) % 2 == 0
            firsts = np.flatnonzero(hit)
            symbols[firsts] = self.made[at[firsts]]
            stays = going & ~np.append(False, hit[:-1])
            out -= np.bincount(row[firsts], minlength=len(words))
            symbols, row = symbols[stays], row[stays]
        return out

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text. A special string inside it is one token, as the library has it by default."""
        if not any(special in text for special in self.special):
            yield from lists_of_pieces(self.pattern, text)
            return
        for part in regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text):
            yield from [[part]] if part in self.special else lists_of_pieces(self.pattern, part)

    def counts(self, tokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token or special string."""
        return self.merge([b"." if t in self.special else t.encode() for t in tokens])


def count_tokens(
    docs: DataFrame, vocabulary_file: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    The vocabulary file is read once on the driver and sent to the tasks, so only
    the driver needs to reach it. Null texts count as empty and have no tokens;
    null and repeated ids are passed through; an empty table gives an empty result.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        counter = docs.sparkSession.sparkContext.broadcast(BytePairCounter(file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = PieceSums(counter.value.pre_tokens, counter.value.counts)
        for batch in batches:
            n_tokens, _ = tokens(text.as_py() for text in batch.column("_text"))
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    text = text_of(text_column)
    rows = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("_text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
