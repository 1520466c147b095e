"""Remove long passages that occur more than once, found by merging Burrows-Wheeler transforms.

Every window of ``SPAN`` bytes is filed under the smallest hash of the short strings
in it. Equal windows are filed alike, so a hash that occurs once rules its windows out.
Neighbouring windows under one hash form a segment. Where all segments of a hash are
equal, they are repeated as a whole. Where they differ, tasks index the distinct ones:
each shard of segments gets a suffix order and its Burrows-Wheeler transform, and the
transforms are merged by refining their interleaving ``STRIDE`` bytes at a time. The
refinement also tells which suffixes agree in their first ``SPAN`` bytes, so shards
are never sorted again and the repeated windows can be read off.

A common line puts very many different segments under one hash. Where they exceed an
index, they are cut and filed again by longer strings, which reach beyond the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.llm.hashing import prefix_hashes, span_hashes
from regresskit.llm.rows import text_of
from regresskit.session import materialize

#: Bytes that must repeat.
SPAN = 200
#: Bytes of the short strings that file a window, and of those that file it again where
#: an index would grow too large. The last are whole windows, so filing always ends.
PARTS = (32, 64, 128, SPAN)
#: Bytes that one round of a merge compares. SPAN is a multiple of it.
STRIDE = 8
#: Windows of a long text that are cut into segments together.
PIECE = 1 << 20
#: Bytes of segments in one shard, and in one index before and in its last file.
SHARD_BYTES, INDEX_BYTES = 1 << 19, 1 << 21
#: Segments that a task sends on together.
BATCH_ROWS = 1 << 14


def segments(data: np.ndarray, part: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(files, starts, lengths, hashes, periodic) of the segments of a text of at least SPAN bytes.

    Windows are filed by the smallest hash of their strings of ``part`` bytes.
    Windows of one segment can only be equal if its text is periodic. The hash that
    files them then occurs before the segment's last window begins.
    """
    for begin in range(0, len(data) - SPAN + 1, PIECE):
        piece = data[begin : begin + PIECE + SPAN - 1]
        prefixes = prefix_hashes(piece)
        at = np.arange(len(piece) - part + 1)
        hashes = span_hashes(prefixes, at, at + part)
        files = sliding_minimum(hashes, SPAN - part + 1)
        starts = np.flatnonzero(np.append(True, files[1:] != files[:-1]))
        ends = np.append(starts[1:], len(files)) + SPAN - 1
        early = hashes[: len(files)] == files
        early[ends - SPAN] = False
        yield files[starts], starts + begin, ends - starts, span_hashes(prefixes, starts, ends), np.logical_or.reduceat(early, starts)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


@dataclass
class Transform:
    """A Burrows-Wheeler transform: for each suffix in order, the STRIDE bytes before it and its place.

    ``inner`` is false where the suffix's text has fewer bytes before it.
    """

    before: np.ndarray
    inner: np.ndarray
    places: np.ndarray


def transform(texts: list[bytes], offset: int) -> Transform:
    """Order a shard's suffixes by SPAN bytes or more. ``offset`` is added to places.

    They are sorted by STRIDE bytes, then the compared length doubles, each time only
    for suffixes that are still tied. A byte stands behind each text.
    """
    data = b"\0".join([*texts, b""])
    n = len(data)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(bytes(STRIDE) + data + bytes(STRIDE), np.uint8), STRIDE)
    words = np.ascontiguousarray(windows).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(words[STRIDE : STRIDE + n])
    keys = words[STRIDE : STRIDE + n][order]
    slots, rank, step = np.arange(n), np.zeros(n + SPAN, np.int64), STRIDE
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if step >= SPAN or not len(slots):
            break
        tied = order[slots]
        keys = rank[tied] * (n + 1) + rank[tied + step]
        resort = np.argsort(keys)
        order[slots], keys = tied[resort], keys[resort]
        step *= 2
    sizes = np.array([len(t) + 1 for t in texts])
    behind = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return Transform(words[order], behind[order] >= STRIDE, order + offset)


def merge(shards: list[Transform]) -> np.ndarray:
    """Interleave transforms until suffixes that agree in SPAN bytes stand together.

    Returns the places of suffixes that agree with another one. Starts with one shard
    after another. Each round moves every suffix to the one that is STRIDE bytes longer,
    which orders them by as many more. A suffix that agrees with no other one takes no
    further part, nor do longer ones that end in it.
    """
    before, inner, places = (np.concatenate([getattr(s, f) for s in shards]) for f in ("before", "inner", "places"))
    rank = np.empty(len(places), np.int32)
    rank[places] = np.arange(len(places), dtype=np.int32)
    longer = np.where(inner, rank[places - STRIDE], -1)
    order = np.argsort(before)
    before[order] = np.cumsum(np.append(False, before[order][1:] != before[order][:-1]))
    before = before.astype(np.int64) << 32  # leaves room for a place in the present order
    at, group = np.arange(len(places), dtype=np.int32), np.zeros(len(places), np.int32)
    for _ in range(SPAN // STRIDE):
        reaches = longer[at] >= 0  # no suffix is longer than its text
        at, group = at[reaches], group[reaches]
        keys = np.sort(before[at] | np.arange(len(at)))
        symbols, order = keys >> 32, keys & 0xFFFFFFFF
        group, at = group[order], longer[at[order]]
        new = np.ones(len(at) + 1, dtype=bool)
        new[1:-1] = (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])
        shared = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1], dtype=np.int32)[shared]
        at = at[shared]
    return places[at]


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which windows of SPAN bytes occur again, in it or in another one."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    shards, first = [], 0
    for i in range(1, len(texts) + 1):
        if i == len(texts) or starts[i] - starts[first] >= min(SHARD_BYTES, sizes.sum() // 2):
            shards.append(transform(texts[first:i], int(starts[first])))
            first = i
    repeated = np.zeros(sizes.sum(), dtype=bool)
    repeated[merge(shards)] = True
    return [repeated[s : s + max(len(t) - SPAN + 1, 0)] for s, t in zip(starts, texts, strict=True)]


def spans(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the bytes that runs of repeated windows cover."""
    edges = np.flatnonzero(np.diff(windows.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] + SPAN - 1


def batch_of(names: list[str], kinds: list[pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repeated_spans(texts: DataFrame, parts: tuple[int, ...] = PARTS) -> DataFrame:
    """(name, start, end): byte ranges that repeated windows cover, by text.

    ``texts`` has the binary columns _name and _text. Windows are filed by strings of
    ``parts[0]`` bytes, and those of too large files again by the next length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "name", "start", "length", "hash", "periodic"]
        held: list[tuple] = []

        def found() -> pa.RecordBatch:
            owners, *columns = zip(*held, strict=True)
            files, starts, lengths, hashes, periodic = (np.concatenate(c) for c in columns)
            owner = pa.array(owners, pa.binary()).take(pa.array(np.repeat(np.arange(len(held)), [len(h[1]) for h in held])))
            values = [files.view(np.int64), owner, starts, lengths, hashes.view(np.int64), periodic]
            return pa.RecordBatch.from_arrays([v if v is owner else pa.array(v) for v in values], names)

        rows = 0
        for batch in batches:
            for name, text in zip(batch.column("_name"), batch.column("_text"), strict=True):
                for found_here in segments(np.frombuffer(text.as_py(), np.uint8), parts[0]):
                    held.append((name.as_py(), *found_here))
                    rows += len(found_here[0])
                    if rows >= BATCH_ROWS:
                        yield found()
                        held.clear()
                        rows = 0
        if held:
            yield found()

    pieces = materialize(
        texts.mapInArrow(cut, "file long, name binary, start long, length long, hash long, periodic boolean"),
        "text-segments",
    )
    end = (F.col("start") + F.col("length")).alias("end")
    if parts[0] == SPAN:  # all windows of a file are equal
        windows = pieces.groupBy("file").agg(F.sum(F.col("length") - (SPAN - 1)).alias("windows"))
        return pieces.join(windows.filter("windows > 1"), "file").select("name", "start", end)

    kinds = (
        pieces.groupBy("file", "hash")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min(F.struct("name", "start", "length")).alias("one"),
            F.max("periodic").alias("periodic"),
        )
    )
    filed = (
        kinds.groupBy("file")
        .agg(
            F.sum("times").alias("all"),
            F.count(F.lit(1)).alias("kinds"),
            F.max("periodic").alias("any_periodic"),
            (F.sum("one.length") > INDEX_BYTES).alias("large"),
        )
        .filter("all > 1 or any_periodic")
    )
    kinds = materialize(kinds.join(filed, "file"), "segment-kinds")
    whole = pieces.join(kinds.filter("times > 1").select("file", "hash"), ["file", "hash"])
    covered = whole.select("name", "start", end)

    # Segments that occur once can still share windows with others; one text of each kind is fetched for that.
    wanted = kinds.filter("kinds > 1 or periodic").select("one.*", "file", "hash", "large")
    wanted = wanted.groupBy("name").agg(F.collect_list(F.struct("start", "length", "file", "hash", "large")).alias("_wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("_text"), batch.column("_wanted"), strict=True):
                data, rows = text.as_py(), places.as_py()
                columns = [*([p[name] for p in rows] for name in ("file", "hash", "large")),
                           [data[p["start"] : p["start"] + p["length"]] for p in rows]]
                yield batch_of(["file", "hash", "large", "bytes"], [pa.int64(), pa.int64(), pa.bool_(), pa.binary()], columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0

        def found() -> pa.RecordBatch:
            marks = repeated_windows([r[2] for r in rows])
            out = [(r[0], r[1], int(a), int(b)) for r, m in zip(rows, marks, strict=True) for a, b in zip(*spans(m), strict=True)]
            return batch_of(["file", "hash", "_from", "_to"], [pa.int64()] * 4, list(zip(*out, strict=True)) or [[]] * 4)

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if held >= INDEX_BYTES and row[0] != rows[-1][0]:
                    yield found()
                    rows.clear()
                    held = 0
                rows.append(row)
                held += len(row[2])
        if rows:
            yield found()

    one_each = texts.dropDuplicates(["_name"]).join(wanted, F.col("_name") == F.col("name")).select("_text", "_wanted")
    fetched = one_each.mapInArrow(fetch, "file long, hash long, large boolean, bytes binary")
    any_large = not kinds.filter("large").isEmpty()
    if any_large:
        fetched = materialize(fetched, "segment-texts")
    small = fetched.filter("not large").select("file", "hash", "bytes")
    compared = small.repartition("file").sortWithinPartitions("file").mapInArrow(
        compare, "file long, hash long, _from long, _to long"
    )
    if any_large:
        segment = F.concat_ws(" ", "file", "hash").cast("binary").alias("_name")
        again = repeated_spans(fetched.filter("large").select(segment, F.col("bytes").alias("_text")), parts[1:])
        keys = F.split(F.col("name").cast("string"), " ")
        compared = compared.unionByName(
            again.select(
                keys[0].cast("long").alias("file"), keys[1].cast("long").alias("hash"),
                F.col("start").alias("_from"), F.col("end").alias("_to"),
            )
        )
    within = pieces.join(materialize(compared, "repeated-parts"), ["file", "hash"]).select(
        "name", (F.col("start") + F.col("_from")).alias("start"), (F.col("start") + F.col("_to")).alias("end")
    )
    return covered.unionByName(within).distinct()


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Removes every byte that a string of SPAN bytes covers which also starts anywhere
    else, in the same document or another. ``n_spans`` counts the removed runs.
    ``with_text`` adds ``kept``, the remaining bytes. Null texts count as empty. Rows
    that repeat an id are documents of their own. An empty table gives an empty result.
    """
    text = text_of(text_column)
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.unhex(F.md5(text.cast("binary"))).alias("_name"), text.alias("_text"))
    found = repeated_spans(rows.filter(F.octet_length("_text") >= SPAN).select("_name", F.col("_text").cast("binary")))
    found = materialize(found.groupBy("name").agg(F.collect_list(F.struct("start", "end")).alias("_spans")), "repeated-spans")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column("_text"), batch.column("_spans"), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for place in places.as_py() or []:
                    change[place["start"]] += 1
                    change[place["end"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                runs = int(np.sum(gone & ~np.append(False, gone[:-1])[: len(gone)]))
                out.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept)[: 4 + with_text])
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=False)]
            if out:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names[: 1 + len(columns)])

    joined = rows.join(found, F.col("_name") == F.col("name"), "left").select("doc_id", "_text", "_spans")
    return joined.mapInArrow(strip, schema)
