"""Exact Jaccard self-join of documents on word shingles, and the groups it forms.

Every document becomes a set of hashed shingles; documents with equal sets are joined
as one. The join then narrows down in three steps, none of which loses a link.

1. All occurrences of a shingle meet in one place and are counted. A document most of
   whose shingles occur nowhere else cannot be similar to anything and is set aside.
2. Shingles are ranked from rare to frequent. Similar documents share one of their
   rarest shingles, so the graph of these shared shingles connects them. Its components
   are searched separately. In a component of several blocks, one central set is compared with
   all others first. Those it links to are connected already and need no search
   among themselves, so only the blocks of other sets meet every block.
3. The search is a T-occurrence problem on inverted lists: which documents are on at
   least T of a document's lists? DivideSkip merges the short lists, keeps documents
   that are on enough of them, and looks these up in the long lists by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regresskit.llm.components import connected_components
from regresskit.llm.hashing import mix, prefix_hashes, span_hashes
from regresskit.llm.rows import text_of, unused
from regresskit.session import materialize

#: Words of a shingle, and the similarity of a link in percent.
WORDS = 4
PERCENT = 85
#: Tasks that count shingles, for each task that gathers them; they sort in Python's memory.
TASKS = 3
#: Shingles of the corpus for each gathering task, at most; smaller corpora are dealt over the session's partitions.
TASK_SHINGLES = 8_000_000
#: Shingles that a task sends on together.
PART_SHINGLES = 600_000
#: Rank of frequent shingles. A shingle that this many sets sent together hold is frequent.
FREQUENT = 255
PART_FREQUENT = 32
#: Documents of one search block, and their shingles together.
BLOCK = 4_000
BLOCK_SHINGLES = 4_000_000
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    data = np.frombuffer(b" ".join(text.encode().translate(LOWER).split()), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    n = max(len(starts) - words + 1, 1)
    return np.unique(span_hashes(prefix_hashes(data), starts[:n], ends[-n:]))


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit name of a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0] >> np.uint64(1))


def needed(sizes, percent: int = PERCENT):
    """Shingles that a set of this size shares with any set it links to, at least."""
    return -(-percent * sizes // 100)


def parts_of_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[dict[int, np.ndarray]]:
    """Distinct sets by key, about PART_SHINGLES at a time."""
    sets: dict[int, np.ndarray] = {}
    held = 0
    for batch in batches:
        for text in batch.column("_text"):
            if len(shingles := shingle_set(text.as_py(), words)):
                sets[set_key(shingles)] = shingles
                held += len(shingles)
            if held >= PART_SHINGLES:
                yield sets
                sets, held = {}, 0
    yield sets


PAIRS = "bucket long, keys binary, shingles binary, ranks binary"


def pair_rows(buckets: np.ndarray, keys: np.ndarray, shingles: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    """(set, shingle, rank) triples packed into one row for each bucket."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    columns = [
        [part.tobytes() for part in np.split(values[order], cuts[1:])] if len(cuts) else []
        for values in (keys.astype(np.int64), shingles.astype(np.uint64), ranks.astype(np.uint8))
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets[order][cuts], pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
        ["bucket", "keys", "shingles", "ranks"],
    )


def unpacked(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The keys, shingles and ranks of packed rows."""
    parts: tuple[list, list, list] = ([], [], [])
    for batch in batches:
        for name, into in zip(("keys", "shingles", "ranks"), parts, strict=True):
            into.append(b"".join(batch.column(name).to_pylist()))
    joined = []
    for part, kind in zip(parts, (np.int64, np.uint64, np.uint8), strict=True):
        joined.append(np.frombuffer(b"".join(part), kind))
        part.clear()
    return joined


def shared_shingles(texts: DataFrame, words: int, percent: int, partitions: int) -> DataFrame:
    """(key, size, shingles) of the sets that share enough shingles to have a link, rarest shingles first."""
    buckets = TASKS * partitions

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in parts_of_sets(batches, words):
            sizes = np.array([len(s) for s in sets.values()], dtype=np.int64)
            names = np.array(list(sets), dtype=np.int64)
            keys, shingles = np.repeat(names, sizes), np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
            _, first, where, times = np.unique(shingles, return_index=True, return_inverse=True, return_counts=True)
            frequent = times[where] >= PART_FREQUENT
            # Frequent ones skip the count; a single occurrence tells the others of their rank.
            told = first[times >= PART_FREQUENT]
            counted = np.concatenate([np.flatnonzero(~frequent), told])
            ranks = np.concatenate([np.ones(np.sum(~frequent)), np.full(len(told), FREQUENT)])
            yield pair_rows((shingles[counted] % np.uint64(buckets)).astype(np.int64), keys[counted], shingles[counted], ranks)
            # Sets also carry their size, under rank 0.
            yield pair_rows(
                -1 - np.concatenate([keys[frequent], names]) % partitions,
                np.concatenate([keys[frequent], names]),
                np.concatenate([shingles[frequent], sizes.astype(np.uint64)]),
                np.concatenate([np.full(frequent.sum(), FREQUENT), np.zeros(len(names))]),
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranks of shared shingles, sent on to their sets; rows that are sent already pass."""
        passed = []

        def waiting() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column("bucket").to_numpy() < 0
                passed.append(batch.filter(pa.array(known)))
                yield batch.filter(pa.array(~known))

        keys, shingles, ranks = unpacked(waiting())
        yield from passed
        order = np.lexsort((keys, shingles))
        keys, shingles, ranks = keys[order], shingles[order], ranks[order]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if len(shingles) else np.zeros(0, int)
        lengths = np.diff(np.append(starts, len(shingles)))
        # A set that several batches hold counts once.
        new = np.append(True, (keys[1:] != keys[:-1]) | (shingles[1:] != shingles[:-1]))[: len(keys)]
        held = np.add.reduceat(new.astype(np.int64), starts) if len(starts) else np.zeros(0, int)
        top = np.maximum.reduceat(ranks, starts) if len(starts) else np.zeros(0, int)
        rank = np.repeat(np.where(top == FREQUENT, FREQUENT, np.minimum(held, FREQUENT)), lengths)
        goes = new & (rank > 1)
        yield pair_rows(-1 - keys[goes] % partitions, keys[goes], shingles[goes], rank[goes])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, shingles, ranks = unpacked(batches)
        order = np.lexsort((shingles, ranks, keys))
        keys, shingles, ranks = keys[order], shingles[order], ranks[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (shingles[1:] != shingles[:-1]) | (ranks[1:] != ranks[:-1]))
        keys, shingles, ranks = keys[new[: len(keys)]], shingles[new[: len(keys)]], ranks[new[: len(keys)]]
        starts = np.flatnonzero(ranks == 0)
        ends = np.append(starts[1:], len(keys))
        sizes = shingles[starts].astype(np.int64)
        stay = np.flatnonzero(ends - starts - 1 >= needed(sizes, percent))
        for some in np.array_split(stay, len(stay) // 1000 + 1):
            sets = [shingles[starts[i] + 1 : ends[i]].tobytes() for i in some]
            columns = [pa.array(keys[starts[some]]), pa.array(sizes[some]), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "shingles"])

    spread_out = texts.mapInArrow(spread, PAIRS).repartition(buckets, "bucket")
    counted = spread_out.mapInArrow(count, PAIRS).repartition(partitions, "bucket")
    return materialize(counted.mapInArrow(gather, "key long, size long, shingles binary"), "shingle-sets")


def search_groups(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What is left to search, as (key, size, shingles, group), and links (a, b) that are known already.

    Sets that a link can connect share a group, of at most two blocks, unless the known links connect them.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shingles = [], []
            for key, size, held in zip(*(batch.column(c).to_pylist() for c in ("key", "size", "shingles")), strict=True):
                held = np.frombuffer(held, np.int64)
                # Shingles of no other set come first in the order, and use up their places.
                own = held[: len(held) - needed(size, percent) + 1]
                keys.append(np.full(len(own), key))
                shingles.append(own)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles)), pa.array(np.concatenate(keys))], ["shingle", "key"]
                )

    rare = materialize(sets.select("key", "size", "shingles").mapInArrow(rarest, "shingle long, key long"), "rare-shingles")
    least = rare.groupBy("shingle").agg(F.min("key").alias("a"), F.max("key").alias("_b")).filter("a != _b")
    nodes = connected_components(rare.join(least, "shingle").select("a", F.col("key").alias("b")))
    def blocks(counted: Column) -> Column:
        shares = F.count(F.when(counted, 1)) / F.lit(BLOCK), F.sum(F.when(counted, F.col("size"))) / F.lit(BLOCK_SHINGLES)
        return F.ceil(F.greatest(*shares))

    # All shingles of a central set are shared, while edits to a copy leave some of its own.
    shared = (F.length("shingles") / F.col("size")).alias("shared")
    sized = nodes.join(sets.select("key", "size", shared), F.col("node") == F.col("key"))
    components = materialize(
        sized.groupBy("root").agg(blocks(F.lit(True)).alias("blocks"), F.max_by("node", F.struct("shared", "node")).alias("pivot")),
        "components",
    )
    small = nodes.join(components.filter("blocks = 1"), "root").select("node", F.col("root").alias("group"))
    large = nodes.join(components.filter("blocks > 1"), "root")
    judged = materialize(near_pivots(sets.join(large, F.col("key") == F.col("node")), percent), "near-pivots")
    parts = judged.groupBy("root").agg(blocks(F.col("near")).alias("near_blocks"), blocks(~F.col("near")).alias("open_blocks"))

    def with_each(n: str, name: Callable[[Column], Column]) -> Column:
        return F.when(F.col(n) > 0, F.transform(F.sequence(F.lit(0), F.col(n) - 1), name)).otherwise(F.array())

    near_own, open_own = (F.pmod(F.xxhash64("key"), n) for n in ("near_blocks", "open_blocks"))
    of_near = with_each("open_blocks", lambda i: F.xxhash64("root", F.lit("near"), near_own, i))
    of_open = F.concat(
        with_each("near_blocks", lambda i: F.xxhash64("root", F.lit("near"), i, open_own)),
        with_each("open_blocks", lambda i: F.xxhash64("root", F.lit("open"), F.least(open_own, i), F.greatest(open_own, i))),
    )
    groups = F.explode(F.when(F.col("near"), of_near).otherwise(of_open)).alias("group")
    placed = small.unionByName(judged.join(parts, "root").select(F.col("key").alias("node"), groups))
    known = judged.filter("near and key != pivot").select(F.col("pivot").alias("a"), F.col("key").alias("b"))
    return sets.join(placed, F.col("key") == F.col("node")).drop("node"), known


def near_pivots(members: DataFrame, percent: int) -> DataFrame:
    """(key, size, root, pivot, near): whether a link connects each set with the pivot of its component.

    A component is dealt over as many groups of rows as it has blocks, each headed by a copy of the pivot.
    """
    columns = ["key", "size", "shingles", "root", "pivot"]
    dealt = members.select(*columns, F.pmod(F.xxhash64("key"), "blocks").alias("part"), F.lit(True).alias("member"))
    copies = members.filter("key = pivot").select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"), F.lit(False).alias("member")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, pivot_size = np.zeros(0, np.int64), 0
        for batch in batches:
            near = []
            for size, held, member in zip(*(batch.column(c).to_pylist() for c in ("size", "shingles", "member")), strict=True):
                held = np.frombuffer(held, np.int64)
                if not member:
                    pivot, pivot_size = np.sort(held), size
                at = np.minimum(np.searchsorted(pivot, held), len(pivot) - 1)
                both = int(np.sum(pivot[at] == held))
                near.append(both * (100 + percent) >= percent * (size + pivot_size))
            kept = batch.select(["key", "size", "root", "pivot"]).append_column("near", pa.array(near, pa.bool_()))
            yield kept.filter(batch.column("member"))

    rows = dealt.unionByName(copies).repartition("root", "part").sortWithinPartitions("root", "part", "member")
    return rows.mapInArrow(compare, "key long, size long, root long, pivot long, near boolean")


def linked(sizes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the first position of the sets that links connect it to.

    ``sets`` hold shared shingles only, ``sizes`` count all. Solves a T-occurrence
    problem for each set among those before it.
    """
    m = len(sets)
    root = np.arange(m)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), lengths)
    order = np.lexsort((owner, token))
    posting = token[order] * m + owner[order]  # sorted: all lists, one after another
    lists = np.searchsorted(posting, np.arange(token.max() + 2) * m)
    length_of = np.diff(lists)
    offsets = np.append(0, np.cumsum(lengths))
    for x in range(1, m):
        tokens = token[offsets[x] : offsets[x + 1]]
        tokens = tokens[np.argsort(length_of[tokens], kind="stable")]
        least = int(needed(int(sizes[x]), percent))
        n_long = min(int(least / (0.01 * np.log2(max(length_of[tokens[-1]], 2)) + 1)), least - 1)
        short, long = tokens[: len(tokens) - n_long], tokens[len(tokens) - n_long :]
        begins, counts = lists[short], length_of[short]
        at = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        on_short = np.bincount(posting[at] % m, minlength=m)[:x]
        some = np.flatnonzero(on_short >= max(least - n_long, 1))
        some = some[root[some] != root[x]]
        total = sizes[some] + sizes[x]
        enough = -(-percent * total // (100 + percent))
        some, enough = some[on_short[some] + n_long >= enough], enough[on_short[some] + n_long >= enough]
        for part in np.array_split(np.arange(len(some)), len(some) // 256 + 1):
            part = part[root[some[part]] != root[x]]
            probe = (long[:, None] * m + some[part]).ravel()
            found = posting[np.minimum(np.searchsorted(posting, probe), len(posting) - 1)] == probe
            shared = on_short[some[part]] + found.reshape(len(long), len(part)).sum(0)
            for y in some[part[shared >= enough[part]]]:
                if root[y] != root[x]:
                    low, high = sorted((root[x], root[y]))
                    root[root == high] = low
    return root


def find_links(grouped: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect the sets of each group as all its links would."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def links() -> pa.RecordBatch:
            own = {key: (size, np.frombuffer(held, np.uint64)) for _, key, size, held in rows}
            keys = np.array(list(own), dtype=np.int64)
            root = linked(np.array([s for s, _ in own.values()]), [h for _, h in own.values()], percent)
            joined = root != np.arange(len(keys))
            return pa.RecordBatch.from_arrays([pa.array(keys[root[joined]]), pa.array(keys[joined])], ["a", "b"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("group", "key", "size", "shingles")), strict=True):
                # Small groups are searched together, which finds the same links.
                if len(rows) >= BLOCK // 4 and row[0] != rows[-1][0]:
                    yield links()
                    rows.clear()
                rows.append(row)
        if rows:
            yield links()

    return grouped.repartition("group").sortWithinPartitions("group", "size").mapInArrow(search, "a long, b long")


def grouped_rows(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """One row per input row: doc_id, _hash (of the text), n_shingles, _key and first.

    ``first`` is the (no_id, doc_id, _hash) of the row that comes first in its component,
    by id and then by hash; it is null for texts without words.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("_text")]
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            columns = [batch.column("doc_id"), batch.column("_hash"), sizes, keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_hash", "n_shingles", "_key"])

    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), text_of(text_column).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sized = materialize(
        texts.select("doc_id", F.xxhash64("_text").alias("_hash"), "_text").mapInArrow(
            measure, f"doc_id {id_type}, _hash long, n_shingles long, _key long"
        ),
        "shingle-counts",
    )
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_SHINGLES))
    sets = shared_shingles(texts.select("_text"), words, percent, partitions)
    groups, known = search_groups(sets, percent)
    roots = connected_components(known.unionByName(find_links(groups, percent)))
    # One row for each set that occurs, so that copies meet as a number, not as rows.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_hash"))
    smallest = sized.filter("_key is not null").groupBy("_key").agg(least.alias("_least"))
    rooted = smallest.join(roots, F.col("_key") == F.col("node"), "left").withColumn("_root", F.coalesce("root", "_key"))
    heads = rooted.groupBy("_root").agg(F.min("_least").alias("first"))
    named = rooted.join(heads, "_root").select(F.col("_key").alias("_set"), "first")
    return sized.join(named, F.col("_key") == F.col("_set"), "left").drop("_set")


def similar_groups(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    Two documents link when their shingle sets have a Jaccard similarity of at least
    ``percent`` percent; ``component_id`` is the smallest id that links lead to. Words
    are separated by ASCII white space, and A-Z count as lower case. Texts with fewer
    than ``words`` words are one shingle; null texts and those without words have none
    and link with nothing. A null id is a component's id only if it has no other. If an
    id is repeated, its rows are documents of their own. An empty table gives an empty
    result.
    """
    component = F.when(F.col("_key").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return grouped_rows(docs, words, percent, id_column, text_column).select("doc_id", "n_shingles", component.alias("component_id"))


def drop_similar(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of similar ones.

    Rows are told apart by id and text, so that one whose id is repeated or null goes only
    if its own text is a near copy. Rows that repeat both are one document and stay
    or go together. Texts without words all stay.
    """
    rows = grouped_rows(docs, words, percent, id_column, text_column)
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_hash") == F.col("first._hash"))
    gone_id, gone_text = unused(docs, "_gone_id"), unused(docs, "_gone_text")
    gone = rows.filter(F.col("_key").isNotNull() & ~is_first).select(F.col("doc_id").alias(gone_id), F.col("_hash").alias(gone_text))
    same_row = F.col(f"`{id_column}`").eqNullSafe(F.col(gone_id)) & (F.xxhash64(text_of(text_column)) == F.col(gone_text))
    return docs.join(gone, same_row, "left_anti")
