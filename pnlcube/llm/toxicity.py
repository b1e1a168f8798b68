"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled documents: ordinary text, and
ordinary text together with the words that mark toxic documents. A window that
the second dictionary compresses better holds toxic matter. Windows whose gain
reaches a threshold are counted, and a logistic curve fitted to the labelled
documents turns counts into a score between 0 and 1.

A word marks toxic text if it follows many different words there and next to
none in ordinary documents. Counting the different words before it, not
documents, keeps copies of one document from making all of its words suspicious.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import LOWER, Texts, in_batches, sliced

TOXIC_ROWS, ORDINARY_ROWS = 2500, 6000
LEAST_CONTEXTS = 5
LEAST_RATIO = 20.0
ORDINARY_BYTES = 32_000
TOXIC_BYTES = 24_000
WINDOW, OVERLAP = 64, 8
GAINS = (2, 3, 5)
THRESHOLD = 0.7

SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

_LETTERS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _contexts(texts: list[bytes]) -> dict[bytes, int]:
    """How many different words stand before each word."""
    before = defaultdict(set)
    for text in texts:
        words = _LETTERS.findall(text)
        for previous, word in zip([b"", *words], words, strict=False):
            before[word].add(previous)
    return {w: len(s) for w, s in before.items()}


class CompressionModel:
    """The two dictionaries and the calibration of their gains."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        bad = _contexts([t for t, y in zip(texts, toxic, strict=True) if y])
        good = _contexts([t for t, y in zip(texts, toxic, strict=True) if not y])
        scale = max(1, sum(good.values())) / max(1, sum(bad.values()))
        marks = [w for w, n in bad.items() if n >= LEAST_CONTEXTS and n * scale > LEAST_RATIO * (good.get(w, 0) + 0.3)]
        marks.sort(key=lambda w: (bad[w], w))
        self.ordinary = b" ".join(sorted(good, key=lambda w: (good[w], w)))[-ORDINARY_BYTES:]
        # The common part stands last in both, so that only the marks make a difference.
        self.toxic = b" ".join(marks)[-TOXIC_BYTES:] + b" " + self.ordinary
        column = pa.array(texts, pa.binary())
        self.weights = _fitted(self.features(Texts(column)), toxic) if len(marks) else np.array([-4.0, *[0.0] * 2 * len(GAINS)])

    def _sizes(self, dictionary: bytes, data: bytes, windows: bytes) -> np.ndarray:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=4, min_match=5, target_length=16,
            strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_dict_id=0,
        )
        content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packed = zstandard.ZstdCompressor(compression_params=settings, dict_data=content).multi_compress_to_buffer(
            zstandard.BufferWithSegments(data, windows)
        )
        return np.fromiter(map(len, packed), np.int64, len(packed))

    def features(self, texts: Texts) -> np.ndarray:
        """For each text, how many windows gain so many bytes, and their share."""
        n = -(-texts.sizes // WINDOW)
        text = np.repeat(np.arange(len(texts)), n)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        start = texts.bounds[text] + nth * WINDOW
        length = np.minimum(start + WINDOW + OVERLAP, texts.bounds[text + 1]) - start
        out = np.zeros((len(texts), 2 * len(GAINS)))
        if len(text):
            data = LOWER[texts.data].tobytes()
            windows = np.stack([start, length], 1).astype("<u8").tobytes()
            gain = self._sizes(self.ordinary, data, windows) - self._sizes(self.toxic, data, windows)
            for i, least in enumerate(GAINS):
                found = np.bincount(text, gain >= least, len(texts))
                out[:, 2 * i], out[:, 2 * i + 1] = np.log1p(found), found / (n + 3)
        return out

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.features(texts) @ self.weights[1:], -30, 30)))


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6, *[0.1] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def chosen_labels(labels: DataFrame, most_toxic: int = TOXIC_ROWS, most_ordinary: int = ORDINARY_ROWS) -> DataFrame:
    """At most ``most_toxic`` rows with ``toxic`` = 1 and ``most_ordinary`` with 0, chosen by hash of ``doc_id``."""
    chosen = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in ((1, most_toxic), (0, most_ordinary))]
    return chosen[0].union(chosen[1])


def learn_toxicity(labelled: DataFrame, most_toxic: int = TOXIC_ROWS, most_ordinary: int = ORDINARY_ROWS) -> CompressionModel:
    """A model from the columns ``doc_id``, ``text`` and ``toxic`` (0 or 1) of ``labelled``.

    It learns from ``most_toxic`` toxic and ``most_ordinary`` other rows at most,
    chosen by hash of ``doc_id``. Rows without text or label are left out.
    """
    rows = labelled.where("text is not null").select("doc_id", "text", "toxic")
    sample = chosen_labels(rows, most_toxic, most_ordinary).toArrow()
    texts = [LOWER[np.frombuffer(t.encode(), np.uint8)].tobytes() for t in sample["text"].to_pylist()]
    return CompressionModel(texts, np.array(sample["toxic"].to_pylist(), np.int64))


def _score(model):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            yield pa.record_batch([part.column("doc_id"), model.value.scores(Texts(part.column("text")))], schema=SCORES)

    return task


def toxicity_scores(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``; null and empty texts get the score of text without a toxic window."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return in_batches(rows, _score(held), SCORES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learnt from two thirds of ``labels``."""
    root = root.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    # The labels are chosen first, so that only their few texts are fetched, by a broadcast of bounded size.
    chosen = chosen_labels(labels.where(~held_out))
    found = toxicity_scores(docs, learn_toxicity(docs.join(F.broadcast(chosen), "doc_id")))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
