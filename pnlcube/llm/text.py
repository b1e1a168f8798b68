"""Vectorised access to the bytes and words of text columns inside Spark tasks.

Tasks get documents as Arrow batches. The helpers here cut a batch into slices
of bounded size and find words, word hashes and word shingles with whole-array
operations on the UTF-8 bytes, so no Python object is made per word.

A word is a maximal run of bytes other than space and the control characters
9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pnlcube.session import new_output_dir

SLICE_BYTES = 1 << 21
# Bits of the table by which ``of_documents`` leaves texts out before they are shuffled, 64 in a row.
FILTER_BITS = 1 << 24

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20_11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def documents_table(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table below ``root`` with its id and text only."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` (long) and ``text``; a null text becomes empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


# Folders written by ``stored`` since the innermost ``stored_result`` began; None outside of any.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back, which cuts its lineage."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    if _WRITTEN.get() is not None:
        _WRITTEN.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build()`` returns, stored; the tables that it stored on the way are deleted."""
    outer, own = _WRITTEN.get(), []
    _WRITTEN.set(own)
    try:
        out = stored(build(), name)
        result = own.pop()
    finally:
        _WRITTEN.set(outer)
        for folder in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    if outer is not None:
        outer.append(result)
    return out


def likely_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others; no text is shuffled.

    Each id sets one bit by its hash. All tasks get the words that have bits
    set, at most ``FILTER_BITS / 64`` rows however many ids there are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bits = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = docs.withColumn("_at", word).join(F.broadcast(bits), F.col("_at") == F.col("_word"))
    return found.where(F.bit_get("_bits", bit) == 1).select(docs.columns)


def of_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, which are all different; hardly any other text is shuffled."""
    # Spark would move a semi-join before the filter, where every text still is.
    return likely_of(docs, ids).join(ids, "doc_id")


def in_batches(df: DataFrame, task: Callable, schema: pa.Schema) -> DataFrame:
    """``df.mapInArrow(task)`` with its result's columns given as an Arrow schema."""
    return df.mapInArrow(task, from_arrow_schema(schema))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_STEP, _STEP_INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Texts:
    """The texts of one slice: ``data`` holds their bytes, ``bounds`` where each begins and ends."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()) if column.null_count == 0 else column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
        self.bounds = at - at[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def document_starts(self) -> np.ndarray:
        """True at the first byte of every text that has one."""
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True
        return first[:-1]

    def span_hashes(self, start: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each byte range; ``fold`` maps bytes to others first."""
        if not len(self.data):
            return np.zeros(len(start), np.uint64)
        values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
        up, down = _powers(1 << max(16, int(len(self.data)).bit_length()))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[end] - total[start]) * down[np.minimum(start, len(self.data))])

    def gram_hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash of the ``size`` bytes from each position on, across the bounds of texts."""
        n = max(0, len(self.data) - size + 1)
        at = np.arange(n)
        return self.span_hashes(at, at + size)

    def spans(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Byte ranges as an Arrow column of binary values."""
        bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(end - start)])
        data = self.data[np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])]
        out = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return out.cast(pa.binary())

    def words(self) -> Words:
        return Words(self)


class Words:
    """Words of all texts of a slice: byte range ``start`` to ``end``, and ``bounds`` of each text's words."""

    def __init__(self, texts: Texts):
        self.texts = texts
        data = texts.data
        inside = ~SPACE[data]
        new_text = texts.document_starts()
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | new_text[1:]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | new_text[1:]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, texts.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, A-Z lower-cased."""
        return self.texts.span_hashes(self.start, self.end, LOWER)


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter; none without words."""
    size = min(size, len(word_hashes))
    if not size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(word_hashes) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(_STEP) + word_hashes[i : i + len(out)]
    return mix(out + np.uint64(size))


def sliced(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each slice has about ``most`` bytes of text; a longer text is a slice alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(Texts(batch.column(text)).sizes)
        at = 0
        while at < batch.num_rows:
            base = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, base + most, "right")))
            yield batch.slice(at, end - at)
            at = end
