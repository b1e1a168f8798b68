"""How deep a strategy's drawdown could get by chance.

A past drawdown shows one order of good and bad days. Random histories, drawn
from a strategy's own day results, show what other orders would have done.

With 5000 histories, the share of histories within ``depth_95`` has a standard
error of 0.3 percentage points, so it lies between 93 and 97 % with a certainty
of more than six standard errors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import MICROS, to_micros
from pnlcube.plans.portfolio import daily_results

HISTORIES = 5000
LEVEL = 0.95
# Day results drawn at once, which bounds a task's memory.
DRAWS = 2_000_000


def depths(histories: np.ndarray) -> np.ndarray:
    """The largest fall of each row's running sum below its highest value so far, the first one included."""
    sums = np.cumsum(histories, axis=1)
    return (np.maximum.accumulate(sums, axis=1) - sums).max(axis=1)


def depth_at(results: np.ndarray, level: float, histories: int, seed: int) -> int:
    """The depth that a share of ``level`` of random histories doesn't exceed."""
    rng = np.random.default_rng(seed)
    block = max(1, DRAWS // len(results))
    found = [depths(results[rng.integers(0, len(results), (min(block, histories - at), len(results)))]) for at in range(0, histories, block)]
    return int(np.sort(np.concatenate(found))[int(np.ceil(level * histories)) - 1])


def _risks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name, values in zip(batch.column("file_name").to_pylist(), batch.column("results"), strict=True):
            results = values.values.to_numpy(zero_copy_only=False)
            depth = depth_at(results, LEVEL, HISTORIES, zlib.crc32(name.encode()))
            rows.append((name, len(results), int(depths(results[None])[0]) / MICROS, depth / MICROS))
        names = ["file_name", "days", "observed_depth", "depth_95"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=RISKS)


RISKS = pa.schema([("file_name", pa.string()), ("days", pa.int64()), ("observed_depth", pa.float64()), ("depth_95", pa.float64())])


def drawdown_risk(spark: SparkSession, root: str, pnl_column: str = "Total_PNL") -> DataFrame:
    """Each uploaded strategy's observed drawdown, and the depth that 95 % of its random histories stay within.

    A strategy's day results fit in one row, as there is one per calendar date.
    Results are the same in every run: a strategy's name seeds its draws.
    """
    daily = daily_results(spark, root, pnl_column)
    in_order = F.array_sort(F.collect_list(F.struct("day", to_micros(F.col("pnl")).alias("pnl"))))
    series = daily.groupBy("file_name").agg(F.transform(in_order, lambda d: d["pnl"]).alias("results"))
    return series.mapInArrow(_risks, "file_name string, days long, observed_depth double, depth_95 double")
