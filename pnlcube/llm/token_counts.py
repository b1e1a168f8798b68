"""Token counts of documents without materialising token ids.

The tokenizer never merges across the start of a white-space run, so a
document's count is the sum over its pre-tokens (a word with the white space
before it) of the number of pieces of each. Pieces are counted once per
distinct pre-token of the corpus and joined to the pre-token frequencies of
each document. The most frequent pre-tokens, ``COMMON`` at most, are looked up
in a broadcast table, which keeps the join free of hot keys; all others go
through the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import Texts, documents_table, id_and_text, in_batches, sliced, stored
from pnlcube.llm.tokens import BYTE_LEVEL, encoder, tokenizer_file

COMMON = 1 << 18
MERGED_ROWS = 1_000_000

VOCABULARY = pa.schema([("pretoken", pa.binary()), ("n", pa.int64())])
PIECES = pa.schema([*VOCABULARY, ("pieces", pa.int64())])
FREQUENCIES = pa.schema([("doc_id", pa.int64()), ("pretoken", pa.binary()), ("n", pa.int64()), ("n_bytes", pa.int64()), ("counted", pa.int64())])


def _merged(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("pretoken").aggregate([("n", "sum")]).rename_columns(VOCABULARY.names)


def _vocabulary(path: str):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held = encoder(path, True), []
        for part in sliced(batches):
            texts = Texts(part.column("text"))
            start, end, _ = tokens.chunks(texts)
            held.append(_merged([pa.table([texts.spans(start, end), np.ones(len(start), np.int64)], schema=VOCABULARY)]))
            if sum(t.num_rows for t in held) > MERGED_ROWS:
                held = [_merged(held)]
                if held[0].num_rows > MERGED_ROWS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    return task


def _pieces(path: str):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path, True)
        for batch in batches:
            counts = [len(tokens.ids(x.decode())) for x in batch.column("pretoken").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(counts, pa.int64())], schema=PIECES)

    return task


def _frequencies(path: str, common):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path, True)
        keys, pieces = common.value
        for part in sliced(batches):
            texts, ids = Texts(part.column("text")), part.column("doc_id").to_numpy()
            start, end, bounds = tokens.chunks(texts)
            h = texts.span_hashes(start, end)
            at = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
            known = keys[at] == h if len(keys) else np.zeros(len(h), bool)
            sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.where(known, pieces[at], 0) if len(keys) else known)])
            doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
            rest = np.flatnonzero(~known)
            order = rest[np.lexsort((h[rest], doc[rest]))]
            fresh = np.ones(len(order), bool)
            fresh[1:] = (h[order][1:] != h[order][:-1]) | (doc[order][1:] != doc[order][:-1])
            first = np.flatnonzero(fresh)
            n, some = np.diff(np.append(first, len(order))), order[first]
            nothing = np.zeros(len(some), np.int64)
            yield pa.record_batch([ids[doc[some]], texts.spans(start[some], end[some]), n, nothing, nothing], schema=FREQUENCIES)
            # A row for the document itself; its key is no valid UTF-8, so it meets no pre-token and spreads evenly.
            own = pa.array([b"\xff" + int(i).to_bytes(8, "little", signed=True) for i in ids], pa.binary())
            yield pa.record_batch([ids, own, np.zeros(len(ids), np.int64), texts.sizes, np.diff(sums[bounds])], schema=FREQUENCIES)

    return task


def _lookup_table(pieces: DataFrame, most: int):
    """The ``most`` most frequent pre-tokens as sorted hashes with their piece counts, broadcast to all tasks."""
    top = pieces.orderBy(F.desc("n"), "pretoken").limit(most).select("pretoken", "pieces").toArrow()
    texts = Texts(top["pretoken"].combine_chunks())
    h = texts.span_hashes(texts.bounds[:-1], texts.bounds[1:])
    order = np.argsort(h)
    return pieces.sparkSession.sparkContext.broadcast((h[order], top["pieces"].to_numpy()[order]))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, common: int = COMMON) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document for a byte-level ``tokenizer`` file.

    ``over_limit`` marks documents of more than ``limit`` tokens. A null or
    empty text has no bytes and no tokens. Documents are told apart by
    ``doc_id``; repeated rows of one id count as one document with the tokens
    of all. Other columns are ignored; an empty table gives no rows.
    """
    docs = id_and_text(docs)
    vocabulary = in_batches(docs, _vocabulary(tokenizer), VOCABULARY).groupBy("pretoken").agg(F.sum("n").alias("n"))
    pieces = stored(in_batches(vocabulary, _pieces(tokenizer), PIECES), "pretokens")
    table = _lookup_table(pieces, common)
    rest = in_batches(docs, _frequencies(tokenizer, table), FREQUENCIES)
    counted = rest.join(pieces.select("pretoken", "pieces"), "pretoken", "left")
    n_tokens = F.sum(F.col("counted") + F.col("n") * F.coalesce("pieces", F.lit(0)))
    return (
        counted.groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the ``documents`` table, with documents of over 1024 tokens marked."""
    return token_counts(documents_table(spark, root), tokenizer_file(BYTE_LEVEL))
