"""Correlation of every two of many series on the days that both have.

Series are dealt into blocks, and each pair of blocks is compared in one task by
products of matrices, so the days of a pair of series are never rows. What is
moved grows with the series and the number of blocks, not with pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SERIES = 512
DAYS_AT_ONCE = 1024
# Where less than this share of the mean square is variance, the two series are compared by themselves.
LEAST_VARIANCE = 1e-3
PAIRS = "a string, b string, common_days long, correlation double"


def _exact(x: np.ndarray, y: np.ndarray) -> float | None:
    """Correlation of two series of equal length; None if either is constant."""
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    size = np.sqrt((x * x).sum()) * np.sqrt((y * y).sum())
    return float((x * y).sum() / size) if size else None


def _products(side: list[np.ndarray], other: list[np.ndarray], shape: tuple[int, int], n_days: int) -> list[np.ndarray]:
    """For all pairs of series: common days, and sums of x, y, x * x, y * y and x * y over them."""
    sums = [np.zeros(shape) for _ in range(6)]
    for at in range(0, n_days, DAYS_AT_ONCE):
        dense = []
        for (series, day, value), size in zip((side, other), shape, strict=True):
            part = (day >= at) & (day < at + DAYS_AT_ONCE)
            has, v = np.zeros((2, size, DAYS_AT_ONCE))
            has[series[part], day[part] - at] = 1
            v[series[part], day[part] - at] = value[part]
            dense += [has, v]
        has_x, x, has_y, y = dense
        for total, (p, q) in zip(sums, [(has_x, has_y), (x, has_y), (has_x, y), (x * x, has_y), (has_x, y * y), (x, y)], strict=True):
            total += p @ q.T
    return sums


def _block_pairs(key: tuple, block: pa.Table) -> pa.Table:
    low, high = (k.as_py() for k in key)
    block = block.combine_chunks()
    names = np.array(block["series"].to_pylist(), object)
    sizes = block["days"].combine_chunks().value_lengths().to_numpy()
    days, values = (block[c].combine_chunks().flatten().to_numpy() for c in ("days", "values"))
    ends = np.cumsum(sizes)
    begins = ends - sizes
    owner = np.repeat(np.arange(len(names)), sizes)
    centred = values - (np.add.reduceat(values, begins) / sizes)[owner]
    found, column = np.unique(days, return_inverse=True)
    constant = np.minimum.reduceat(values, begins) == np.maximum.reduceat(values, begins)

    sides, members = [], []
    for number in (low, high):
        some = block["own"].to_numpy() == number
        place, part = np.cumsum(some) - 1, some[owner]
        members.append(np.flatnonzero(some))
        sides.append([place[owner[part]], column[part], centred[part]])
    if not len(members[0]) or not len(members[1]):
        return pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string()), "common_days": pa.array([], pa.int64()), "correlation": pa.array([], pa.float64())})
    sums = _products(*sides, (len(members[0]), len(members[1])), len(found))

    i, j = np.nonzero(sums[0] > 0.5)
    n, x, y, xx, yy, xy = (s[i, j] for s in sums)
    i, j = members[0][i], members[1][j]
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(names)] = np.arange(len(names))
    once = rank[i] < rank[j] if low == high else np.ones(len(i), bool)
    i, j, n, x, y, xx, yy, xy = (v[once] for v in (i, j, n, x, y, xx, yy, xy))
    var_x, var_y = xx / n - (x / n) ** 2, yy / n - (y / n) ** 2
    known = (n > 1.5) & ~constant[i] & ~constant[j]
    sure = known & (var_x > LEAST_VARIANCE * xx / n) & (var_y > LEAST_VARIANCE * yy / n)
    out = np.full(len(i), np.nan)
    out[sure] = (xy / n - x / n * y / n)[sure] / (np.sqrt(var_x[sure]) * np.sqrt(var_y[sure]))
    for k in np.flatnonzero(known & ~sure).tolist():
        one, two = (slice(begins[s], ends[s]) for s in (i[k], j[k]))
        _, p, q = np.intersect1d(days[one], days[two], True, return_indices=True)
        exact = _exact(values[one][p], values[two][q])
        out[k] = np.nan if exact is None else exact
    first, second = np.where(rank[i] < rank[j], i, j), np.where(rank[i] < rank[j], j, i)
    text = pa.array(names, pa.string())
    correlation = pa.array(np.clip(out, -1, 1), mask=np.isnan(out))
    return pa.table({"a": text.take(pa.array(first)), "b": text.take(pa.array(second)), "common_days": np.rint(n).astype(np.int64), "correlation": correlation})


def correlations(daily: DataFrame, series: str, day: str, value: str) -> DataFrame:
    """``a, b, common_days, correlation`` of every two series with a common day, ``a`` before ``b``.

    ``daily`` has one row per series and day. The correlation is null with fewer
    than two common days, or if either series is constant on them.
    """
    found = daily.groupBy(F.col(series).alias("series")).agg(F.collect_list(F.struct(F.unix_date(day).alias("day"), F.col(value).alias("value"))).alias("r"))
    blocks = daily.select(series).distinct().count() // BLOCK_SERIES + 1
    own = F.pmod(F.xxhash64("series"), F.lit(blocks)).cast("int")
    dealt = found.where("series is not null").select("series", own.alias("own"), F.col("r.day").alias("days"), F.col("r.value").alias("values"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")
    return dealt.groupBy("low", "high").applyInArrow(_block_pairs, PAIRS)
