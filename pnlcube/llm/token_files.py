"""Token-id files: documents as coded, checksummed blocks of token ids.

The files are a Parquet table sorted by ``doc_id``, one row per segment:
``first_doc``, ``last_doc``, ``n_ids`` and ``segment``, the binary part. A
segment holds whole documents:

    "TKS1", the number of documents and of blocks (unsigned 32-bit each)
    doc_id (signed 64-bit) of each document
    number of ids (unsigned 64-bit) of each document
    ids, bytes and crc32 (unsigned 32-bit each) of each block
    the blocks: ids coded by ``range_coder``, each from an empty model

All numbers are little-endian. The crc32 is that of a block's ids as unsigned
32-bit integers and is checked when the block is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pnlcube.llm.offsets import with_offsets
from pnlcube.llm.range_coder import BLOCK_IDS, checksum, decode_blocks, encode_blocks
from pnlcube.llm.text import Texts, documents_table, id_and_text, in_batches, sliced, stored
from pnlcube.llm.tokens import BYTE_LEVEL, encoder, tokenizer_file
from pnlcube.session import new_output_dir

MAGIC = b"TKS1"
SEGMENT_IDS = 2048 * BLOCK_IDS
END_ID = 0

SEGMENTS = pa.schema([("first_doc", pa.int64()), ("last_doc", pa.int64()), ("n_ids", pa.int64()), ("segment", pa.binary())])
TOKENS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])


def write_segment(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of documents with ``counts`` ids each, laid end to end in ``ids`` (all below 65536)."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    sizes = np.full(n_blocks, BLOCK_IDS, np.int64)
    sizes[-1] = len(ids) - BLOCK_IDS * (n_blocks - 1)
    rows = np.zeros((n_blocks, BLOCK_IDS), np.uint32)
    rows.ravel()[: len(ids)] = ids
    blocks = encode_blocks(rows, sizes)
    index = np.array([[n, len(b), checksum(r[:n])] for n, b, r in zip(sizes.tolist(), blocks, rows, strict=True)], "<u4")
    head = np.array([len(doc_ids), n_blocks], "<u4")
    return b"".join([MAGIC, head.tobytes(), doc_ids.astype("<i8").tobytes(), counts.astype("<u8").tobytes(), index.tobytes(), *blocks])


def read_segment(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a segment; damage raises ValueError."""
    if raw[:4] != MAGIC:
        raise ValueError("not a token segment")
    n_docs, n_blocks = np.frombuffer(raw, "<u4", 2, 4).tolist()
    doc_ids = np.frombuffer(raw, "<i8", n_docs, 12)
    counts = np.frombuffer(raw, "<u8", n_docs, 12 + 8 * n_docs).astype(np.int64)
    at = 12 + 16 * n_docs
    index = np.frombuffer(raw, "<u4", 3 * n_blocks, at).reshape(-1, 3).astype(np.int64)
    ends = at + 12 * n_blocks + np.cumsum(index[:, 1])
    rows = decode_blocks([raw[e - n : e] for e, n in zip(ends.tolist(), index[:, 1].tolist(), strict=True)], index[:, 0])
    parts = [r[:n] for r, n in zip(rows, index[:, 0].tolist(), strict=True)]
    for i, (part, crc) in enumerate(zip(parts, index[:, 2].tolist(), strict=True)):
        if checksum(part) != crc:
            raise ValueError(f"block {i} of a token segment is damaged")
    return doc_ids, counts, np.concatenate(parts)


def _segments(path: str, end_id: int):
    def segment(held: list) -> pa.RecordBatch:
        docs, counts, ids = (np.concatenate(x) for x in zip(*held, strict=True))
        return pa.record_batch([docs[:1], docs[-1:], np.array([len(ids)]), pa.array([write_segment(docs, counts, ids)])], schema=SEGMENTS)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held = encoder(path, True), []
        for part in sliced(batches):
            ids, bounds = tokens.encode(Texts(part.column("text")))
            ids = np.insert(ids, bounds[1:], end_id)
            held.append((part.column("doc_id").to_numpy(), np.diff(bounds) + 1, ids))
            if sum(len(h[2]) for h in held) >= SEGMENT_IDS:
                yield segment(held)
                held = []
        if held:
            yield segment(held)

    return task


def _documents(with_ids: bool):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column("segment"):
                docs, counts, ids = read_segment(raw.as_py())
                plain, ends = ids.astype("<u4"), np.cumsum(counts)
                crc = [zlib.crc32(plain[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                values = [plain[e - n : e].astype(np.int32) if with_ids else None for e, n in zip(ends, counts, strict=True)]
                yield pa.record_batch([docs, counts, pa.array(crc, pa.int64()), pa.array(values, pa.list_(pa.int32()))], schema=TOKENS)

    return task


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write token-id files below ``path``, in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone. Other columns are ignored, and an empty table gives files without
    segments. Repeated rows are written as often as they stand.
    """
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_batches(ordered, _segments(tokenizer, end_id), SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_crc32`` and, unless ``with_ids`` is off, ``ids`` of the documents in token-id files."""
    out = in_batches(spark.read.parquet(path).select("segment"), _documents(with_ids), TOKENS)
    return out if with_ids else out.drop("ids")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table as token-id files, read them back and give each document's place and checksum."""
    path = new_output_dir(spark, "token-files")
    write_token_files(documents_table(spark, root), tokenizer_file(BYTE_LEVEL), path)
    found = with_offsets(stored(read_token_files(spark, path, with_ids=False), "token-counts"), ["doc_id"], "n_tokens")
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")
