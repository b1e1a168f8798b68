"""Packing of documents into token sequences along a space-filling curve.

Each token id stands for a hashed random direction in a few dimensions; a
document's vector is the mean over its tokens. Vectors are scaled by the
corpus's mean and deviation, put on a grid and ordered by Hilbert key, so that
similar documents are neighbours. The documents are then laid end to end along
the curve and cut into sequences of equal length, which leaves no padding but
in the last one; its rest is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.offsets import with_offsets
from pnlcube.llm.text import Texts, documents_table, id_and_text, in_batches, mix, sliced, stored
from pnlcube.llm.tokens import WORD_LEVEL, encoder, tokenizer_file

DIMENSIONS = 4
GRID_BITS = 12
END_ID = 1

TOKENS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), *[(f"x{i}", pa.float64()) for i in range(DIMENSIONS)]])
KEYS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("curve", pa.int64())])
PIECES = pa.schema(
    [
        *[("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())],
        *[("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64())],
        ("ids", pa.binary()),
    ]
)


def directions(ids: int) -> np.ndarray:
    """A hashed direction of +1 and -1 for each token id."""
    h = mix(np.arange(1, ids + 1, dtype=np.uint64))
    return np.stack([((h >> np.uint64(7 * i)) & np.uint64(1)).astype(np.float64) * 2 - 1 for i in range(DIMENSIONS)], 1)


def hilbert_keys(points: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Positions of grid points (one row each, values below 2**bits) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            up = (x[i] & q) != 0
            swap = np.where(up, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(up, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for i in range(n):
            key = key << 1 | (x[i] >> b) & 1
    return key


def _tokens(path: str, end_id: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path, False)
        towards = directions(tokens.tokenizer.get_vocab_size())
        for part in sliced(batches):
            ids, bounds = tokens.encode(Texts(part.column("text")))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            n = np.diff(bounds)
            means = np.add.reduceat(towards[ids], bounds[:-1]) / n[:, None]
            # Two bytes an id where the vocabulary allows halve what is stored and moved.
            raw = ids.astype("<u2" if len(towards) <= 1 << 16 else "<u4")
            values = [raw[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([part.column("doc_id"), n, pa.array(values, pa.binary()), *means.T], schema=TOKENS)

    return task


def _curve(centre: list[float], spread: list[float]):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(f"x{i}").to_numpy() for i in range(DIMENSIONS)], 1)
            unit = 1 / (1 + np.exp(-1.7 * (x - centre) / spread))
            grid = np.clip((unit * (1 << GRID_BITS)).astype(np.int64), 0, (1 << GRID_BITS) - 1)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n"), hilbert_keys(grid)], schema=KEYS)

    return task


def sequence_bounds(first: int, last: int, total: int, size: int) -> list[tuple[int, int, int]]:
    """Number, begin and end of the sequences that hold positions ``first`` to ``last`` of ``total`` in all."""
    out, whole = [], total // size
    for number in range(first // size, min(whole, (last - 1) // size + 1)):
        out.append((number, number * size, (number + 1) * size))
    at, number, part = whole * size, whole, 1 << max(0, size.bit_length() - 1)
    while part and at < last:
        if total - at >= part:
            if at + part > first:
                out.append((number, at, at + part))
            at, number = at + part, number + 1
        else:
            part >>= 1
    return out


def _pieces(total: int, size: int, width: str, with_ids: bool):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, n, ids, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids", "at")), strict=True):
                raw = np.frombuffer(ids, width).astype("<u4").tobytes()
                for number, begin, end in sequence_bounds(at, at + n, total, size):
                    a, b = max(at, begin), min(at + n, end)
                    piece = raw[4 * (a - at) : 4 * (b - at)]
                    rows.append((doc, a - at, b - a, zlib.crc32(piece), n, number, a - begin, end - begin, piece if with_ids else None))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(PIECES)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

    return task


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents in sequences of at most ``size`` (a power of two) tokens.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_length`` and, unless ``with_ids`` is off, the ``ids``. Every
    document ends with ``end_id``, so an empty or null text is that id alone.
    ``doc_id`` must tell rows apart. Other columns are ignored; an empty table
    gives no rows.
    """
    tokens = stored(in_batches(id_and_text(docs), _tokens(tokenizer, end_id), TOKENS), "tokens")
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    shape = tokens.agg(F.sum("n").alias("total"), *[F.avg(c).alias(f"m{c}") for c in axes], *[F.stddev_pop(c).alias(f"s{c}") for c in axes]).first()
    centre = [shape[f"m{c}"] or 0.0 for c in axes]
    spread = [shape[f"s{c}"] or 1.0 for c in axes]
    keys = in_batches(tokens.select("doc_id", "n", *axes), _curve(centre, spread), KEYS)
    places = with_offsets(keys, ["curve", "doc_id"], "n", "at").select("doc_id", "at")
    from tokenizers import Tokenizer

    width = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    placed = tokens.select("doc_id", "n", "ids").join(places, "doc_id")
    pieces = in_batches(placed, _pieces(shape["total"] or 0, size, width, with_ids), PIECES)
    return pieces if with_ids else pieces.drop("ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens; piece positions and checksums."""
    return pack_documents(documents_table(spark, root), tokenizer_file(WORD_LEVEL), with_ids=False)
