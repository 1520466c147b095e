"""Exact quantiles of many columns, found digit by digit.

Doubles are mapped to integers that sort the same way. Each pass counts, within the
range that still holds a wanted rank, how many values have each next digit, and keeps
the digit that the rank falls on. A range is done when all of its values are equal,
after seven passes of ten bits at most. Tasks only ever send counts, so no task or
driver gathers values, however many there are or however they cluster.

The quantile at fraction p interpolates linearly at 0-based position p * (n - 1) of
the sorted non-missing values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.functions.columns import nan_to_null

BITS = 10
TOP = np.uint64(1 << 63)


def sortable(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the doubles; -0.0 counts as 0.0."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & TOP, ~bits, bits | TOP)


def as_double(key: int) -> float:
    bits = key & ~(1 << 63) if key >> 63 else ~key & (1 << 64) - 1
    return float(np.array([bits], dtype=np.uint64).view(np.float64)[0])


def _digit_counts(ranges: list[tuple[int, int]], above: int, shift: int):
    """For mapInPandas: counts of the next digit, and the extremes, of each (column, leading digits).

    The digit is made of the bits from ``shift`` up to ``above``.
    """
    width = above - shift

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(ranges), 1 << width), dtype=np.int64)
        lows, highs = np.full(len(ranges), 2**64 - 1, np.uint64), np.zeros(len(ranges), np.uint64)
        for pdf in batches:
            keys = {}
            for i, (column, prefix) in enumerate(ranges):
                if column not in keys:
                    values = pdf.iloc[:, column].to_numpy(dtype="float64", na_value=np.nan)
                    keys[column] = sortable(values[~np.isnan(values)])
                inside = keys[column] if above == 64 else keys[column][keys[column] >> np.uint64(above) == np.uint64(prefix)]
                if len(inside):
                    digits = inside >> np.uint64(shift) & np.uint64((1 << width) - 1)
                    counts[i] += np.bincount(digits.astype(np.int64), minlength=1 << width)
                    lows[i], highs[i] = min(lows[i], inside.min()), max(highs[i], inside.max())
        at, digit = np.nonzero(counts)
        signed = [(x ^ TOP).view(np.int64)[at] for x in (lows, highs)]
        yield pd.DataFrame({"i": at, "digit": digit, "n": counts[at, digit], "low": signed[0], "high": signed[1]})

    return run


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict[float, float | None]]:
    """``{column: {p: quantile}}``; None for a column without values. Null and NaN are missing."""
    values = df.select(*[nan_to_null(c).alias(f"x{i}") for i, c in enumerate(cols)])
    sizes: dict[int, int] = {}
    # (column, rank among all): (leading digits, rank within their range)
    open_ranks: dict[tuple[int, int], tuple[int, int]] = {(c, -1): (0, 0) for c in range(len(cols))}
    found: dict[tuple[int, int], float] = {}
    for above in range(64, 0, -BITS):
        shift = max(above - BITS, 0)
        ranges = sorted({(c, prefix) for (c, _), (prefix, _) in open_ranks.items()})
        if not ranges:
            break
        parts = values.mapInPandas(_digit_counts(ranges, above, shift), "i int, digit int, n long, low long, high long")
        rows = parts.groupBy("i", "digit").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        held: dict[tuple[int, int], list] = {r: [] for r in ranges}
        for r in rows.orderBy("i", "digit").collect():
            held[ranges[r["i"]]].append(r)
        if not sizes:
            sizes = {c: sum(r["n"] for r in held[c, 0]) for c in range(len(cols))}
            positions = {(c, math.floor(p * (n - 1)) + k) for c, n in sizes.items() for p in probs for k in (0, 1) if n}
            open_ranks = {(c, min(rank, sizes[c] - 1)): (0, min(rank, sizes[c] - 1)) for c, rank in positions}
        following = {}
        for (c, rank), (prefix, within) in open_ranks.items():
            digits = held[c, prefix]
            if min(r["low"] for r in digits) == max(r["high"] for r in digits):
                found[c, rank] = as_double(digits[0]["low"] + (1 << 63))
                continue
            for r in digits:
                if within < r["n"]:
                    break
                within -= r["n"]
            following[c, rank] = (prefix << above - shift | r["digit"], within)
        open_ranks = following
    found |= {key: as_double(prefix) for key, (prefix, _) in open_ranks.items() if key[1] >= 0}
    result: dict[str, dict[float, float | None]] = {}
    for i, c in enumerate(cols):
        result[c] = dict.fromkeys(probs)
        for p in probs if sizes.get(i) else []:
            place = p * (sizes[i] - 1)
            low, high = (found[i, min(math.floor(place) + k, sizes[i] - 1)] for k in (0, 1))
            result[c][p] = low + (place - math.floor(place)) * (high - low)
    return result
