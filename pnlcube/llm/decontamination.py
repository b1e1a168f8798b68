"""Search for benchmark items inside training documents.

An item is represented by the SimHash fingerprints of its first and last words,
as many as the largest power of two below 80 % of its length. Windows of the
same size slide over every document word by word. A fingerprint has four blocks
of 16 bits; any two within ``RADIUS`` bits differ by one bit at most in some
block, so an index of all blocks and their one-bit neighbours finds every such
pair. Changes at both ends of an item can put both fingerprints out of reach, so
all runs of ``RUN`` words of an item are indexed as well: a place of 75 %
similarity always has such a run unchanged. A candidate place is then compared
in full: the weighted Jaccard similarity (each shingle counts as often as it
occurs) between the item's shingles and those of as many document words.

The benchmark is taken in parts of ``PART_ITEMS`` items, each small enough to
be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import Texts, documents_table, id_and_text, in_batches, shingles, sliced

WORDS = 5
PERCENT = 75
RADIUS = 7
LONGEST_WINDOW = 128
RUN = 8
PART_ITEMS = 5000

MATCHES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])

U = np.uint64
_LANES = U(0x0101010101010101)
_NEAR = np.concatenate([[0], 1 << np.arange(16)])


class _Counts:
    """Running counts of each hash bit over words, eight bits of a byte each in every 64-bit number."""

    def __init__(self, hashes: np.ndarray):
        self.total = []
        for k in range(8):
            c = np.zeros(len(hashes) + 1, U)
            np.cumsum((hashes >> U(k)) & _LANES, out=c[1:])
            self.total.append(c)

    def fingerprints(self, size: int) -> np.ndarray:
        """SimHash of the window of ``size`` words (128 at most) at each word that has so many after it."""
        n = max(0, len(self.total[0]) - size)
        out = np.zeros(n, U)
        carry = U(127 - size // 2) * _LANES
        for k, c in enumerate(self.total):
            more = ((c[size : size + n] - c[:n] + carry) >> U(7)) & _LANES
            out |= more << U(k)
        return out


def window_size(n_words: int) -> int:
    """Words in the windows that stand for an item of ``n_words`` words."""
    return min(LONGEST_WINDOW, 1 << max(0, int(0.8 * n_words).bit_length() - 1))


class ItemIndex:
    """Fingerprint blocks of benchmark items by window size."""

    def __init__(self, items: list[tuple[int, np.ndarray]], words: int):
        self.items = items
        self.shingles = [np.unique(shingles(h, words), return_counts=True) for _, h in items]
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, (_, h) in enumerate(items):
            if len(h):
                size = window_size(len(h))
                prints = _Counts(h).fingerprints(size)
                for at in {0, len(h) - size}:
                    found.setdefault(size, []).append((int(prints[at]), i, at))
        self.sizes = {}
        for size, rows in found.items():
            prints = np.array([r[0] for r in rows], U)
            where = np.array([r[1:] for r in rows], np.int64)
            blocks = []
            for b in range(4):
                value = (prints >> U(16 * b)).astype(np.int64) & 0xFFFF
                near = (value[:, None] ^ _NEAR).ravel()
                order = np.argsort(near, kind="stable")
                starts = np.zeros((1 << 16) + 1, np.int32)
                np.cumsum(np.bincount(near, minlength=1 << 16), out=starts[1:])
                blocks.append((starts, (order // len(_NEAR)).astype(np.int32)))
            self.sizes[size] = (prints, where, blocks)
        runs = [shingles(h, RUN) if len(h) >= RUN else np.zeros(0, U) for _, h in items]
        keys = np.concatenate([np.zeros(0, U), *runs])
        order = np.argsort(keys, kind="stable")
        lengths = np.array([len(r) for r in runs], np.int64)
        at = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.run_where = np.stack([at, np.repeat(np.arange(len(items)), lengths)], 1)[order]
        self.runs, self.run_starts, self.run_counts = np.unique(keys[order], return_index=True, return_counts=True)
        self.run_ends = np.zeros(1 << 20, bool)
        self.run_ends[self.runs & U((1 << 20) - 1)] = True

    def run_places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every place that has a run of words in common with the item."""
        runs = shingles(hashes, RUN) if len(hashes) >= RUN else np.zeros(0, U)
        at = np.flatnonzero(self.run_ends[runs & U((1 << 20) - 1)])
        row = np.searchsorted(self.runs, runs[at])
        known = row < len(self.runs)
        at, row = at[known], row[known]
        same = self.runs[row] == runs[at]
        at, row = at[same], row[same]
        n = self.run_counts[row]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        where = self.run_where[np.repeat(self.run_starts[row], n) + nth]
        return np.repeat(at, n) - where[:, 0], where[:, 1]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First word and item of every place that has a fingerprint within the radius of the item's, or a run in common."""
        counts = _Counts(hashes)
        yield self.run_places(hashes)
        for size, (prints, where, blocks) in self.sizes.items():
            windows = counts.fingerprints(size)
            for b, (starts, rows) in enumerate(blocks):
                value = (windows >> U(16 * b)).astype(np.uint16)
                n = np.diff(starts)[value]
                at = np.flatnonzero(n)
                n = n[at]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                window, row = np.repeat(at, n), rows[np.repeat(starts[value[at]], n) + nth]
                near = np.flatnonzero(np.bitwise_count(windows[window] ^ prints[row]) <= RADIUS)
                yield window[near] - where[row[near], 1], where[row[near], 0]


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def _search(index, words: int, percent: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for part in sliced(batches):
            found = Texts(part.column("text")).words()
            h, ids = found.hashes(), part.column("doc_id").to_numpy()
            pairs = [np.stack(x, 1) for x in items.candidates(h)]
            places = np.unique(np.concatenate(pairs), axis=0)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for at, i in places.tolist():
                n = len(items.items[i][1])
                middle = min(max(at + n // 2, 0), len(h) - 1)
                doc = int(np.searchsorted(found.bounds, middle, "right")) - 1
                low, high = max(at, int(found.bounds[doc])), min(at + n, int(found.bounds[doc + 1]))
                alike = _similarity(items.shingles[i], np.unique(shingles(h[low:high], words), return_counts=True))
                if 100 * alike >= percent and alike > best.get((doc, i), (0.0, 0))[0]:
                    best[doc, i] = (alike, low - int(found.bounds[doc]))
            if best:
                docs, numbers = zip(*best, strict=True)
                alike, first = zip(*best.values(), strict=True)
                item_ids = [items.items[i][0] for i in numbers]
                yield pa.record_batch([ids[list(docs)], np.array(item_ids), np.array(alike), np.array(first)], schema=MATCHES)

    return task


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` of the best place of each benchmark item in each document.

    ``benchmark`` has ``item_id`` and ``text``. Only places of at least
    ``percent`` similarity are returned. Items and documents without words, or
    null, match nothing; an item shorter than ``words`` words is one shingle.
    Upper and lower case are the same.
    Repeated items are each reported; other columns are ignored.
    """
    docs = id_and_text(docs).withColumn("text", F.lower("text"))
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    parts = max(1, -(-items.count() * 5 // (4 * PART_ITEMS)))
    out = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        found = Texts(rows["text"].combine_chunks()).words()
        h = found.hashes()
        held = [(i, h[a:b]) for i, a, b in zip(rows["item_id"].to_pylist(), found.bounds, found.bounds[1:], strict=False)]
        index = spark.sparkContext.broadcast(ItemIndex([x for x in held if x[0] is not None], words))
        matches = in_batches(docs, _search(index, words, percent), MATCHES)
        out = matches if out is None else out.union(matches)
    return out


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the ``documents`` table that hold items of the ``benchmark`` table, and which."""
    return benchmark_matches(documents_table(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
