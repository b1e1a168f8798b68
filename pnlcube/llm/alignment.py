"""How the tokens of two tokenizers line up over a corpus.

A byte-level tokenizer (A) reads a space and the text; a piece tokenizer (B)
reads the text and adds that space itself, so both cover the same bytes. Where
tokens of both end at one offset, a group ends. Every token of A in a group is
linked with every token of B in it.

Equal texts are found by a shuffle on the whole text, and each is tokenized and
aligned once. An id pair's count is the number of documents that hold it
linked, so a text adds its number of copies. The measures of a text then go
back to all its documents by the text's SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import Texts, documents_table, in_batches, sliced, stored
from pnlcube.llm.tokens import BYTE_LEVEL, ChunkEncoder, tokenizer_file

PIECE_LEVEL = "piece_bpe_32k.model"

# Id pairs looked up in a broadcast table; all others are joined.
COMMON = 1 << 19
# A text with more than this share of all documents is joined by broadcast; there can be at most 1000 such texts.
HOT_SHARE = 1 / 1000
# Groups with more links than this are counted by distinct ids.
LARGE_GROUP = 4096
# Bytes of text aligned at once; working arrays take some hundred bytes for each.
SLICE_BYTES = 1 << 19
# Token ids and pre-tokens that a worker keeps for texts to come.
CACHED_IDS, CACHED_PIECES = 1 << 21, 100_000
SPACE = 32

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = pa.schema(
    [("text_key", pa.binary()), ("copies", pa.int64()), *[(m, pa.int64()) for m in MEASURES]]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64()))]
)
PAIR_COUNTS = pa.schema([("pair", pa.int64()), ("documents", pa.int64())])
SCORED = pa.schema([("text_key", pa.binary()), ("n_best", pa.int64()), ("count_sum", pa.int64())])
UNCOMMON = pa.schema([("text_key", pa.binary()), ("pair", pa.int64()), ("links", pa.int64())])


class PieceEncoder(ChunkEncoder):
    """Piece ids of texts that begin with a space, kept by chunk as in ``ChunkEncoder``.

    A chunk begins at a space that follows another character, since no piece
    goes across such a place.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.n_pieces = self.model.get_piece_size()
        self.lone_space = [self.model.piece_to_id("▁")]
        self.keeps_spaces = True
        self._clear()

    def ids(self, text: str) -> list[int]:
        # The library adds the first space itself, and gives nothing at all for an empty text.
        return self.model.encode(text[1:]) or self.lone_space

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begins = texts.data == SPACE
        begins[1:] &= texts.data[:-1] != SPACE
        starts = np.flatnonzero(begins | texts.document_starts())
        return starts, np.append(starts[1:], len(texts.data)), np.searchsorted(starts, texts.bounds)


class Aligned(NamedTuple):
    """Tokens of a slice's texts, in groups that end where tokens of both tokenizers end.

    ``ids`` and ``group`` have one entry per token, ``first`` and ``n`` one per
    group, each for A and for B; ``text`` is the text of a group.
    """

    ids: tuple[np.ndarray, np.ndarray]
    group: tuple[np.ndarray, np.ndarray]
    first: tuple[np.ndarray, np.ndarray]
    n: tuple[np.ndarray, np.ndarray]
    text: np.ndarray


class Aligner:
    """Both tokenizers, and what their ids stand for."""

    def __init__(self, byte_level: str, piece_level: str):
        self.a, self.b = ChunkEncoder(byte_level, True), PieceEncoder(piece_level)
        self.a.tokenizer.encode_special_tokens = True
        # A character of a byte-level token stands for one byte.
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_size[list(vocabulary.values())] = [len(token) for token in vocabulary]
        model = self.b.model
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(self.b.n_pieces)))]
        self.b_size = np.array([len(p) for p in pieces])
        self.b_start = np.cumsum(self.b_size) - self.b_size
        self.b_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        # How ids are written inside a group and at its end, A before B.
        self.written = [f"{i}{mark}" for n, end in ((len(self.a_size), "|"), (self.b.n_pieces, ";")) for i in range(n) for mark in (",", end)]

    def align(self, texts: Texts) -> Aligned:
        """Groups of all texts but those whose bytes B doesn't give back."""
        (a, bounds_a), (b, bounds_b) = self.a.encode(texts), self.b.encode(texts)
        for encoder in (self.a, self.b):
            if encoder.used > CACHED_IDS:
                encoder._clear()
        if len(self.a.pieces) > CACHED_PIECES:
            self.a.pieces.clear()
        size = self.b_size[b]
        before = np.cumsum(size) - size
        total = np.diff(np.append(before, size.sum())[bounds_b])
        text_a, text_b = (np.repeat(np.arange(len(texts)), np.diff(x)) for x in (bounds_a, bounds_b))
        whole = total == texts.sizes
        begin = before - np.append(before, size.sum())[bounds_b[:-1]][text_b] + texts.bounds[:-1][text_b]
        some = whole[text_b]
        step = np.arange(size[some].sum()) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
        differs = self.b_bytes[np.repeat(self.b_start[b[some]], size[some]) + step] != texts.data[np.repeat(begin[some], size[some]) + step]
        whole[np.repeat(text_b[some], size[some])[differs]] = False

        end_a = np.cumsum(self.a_size[a])
        keep_a, keep_b = whole[text_a], whole[text_b]
        ids, ends = (a[keep_a].astype(np.int64), b[keep_b].astype(np.int64)), (end_a[keep_a], (begin + size)[keep_b])
        common = np.intersect1d(*ends, assume_unique=True)
        group = tuple(np.searchsorted(common, e) for e in ends)
        n = tuple(np.bincount(g, minlength=len(common)) for g in group)
        return Aligned(ids, group, tuple(np.cumsum(x) - x for x in n), n, np.searchsorted(texts.bounds, common) - 1)

    def checksums(self, found: Aligned, n_texts: int) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without groups."""
        (ids_a, ids_b), (group_a, group_b), (first_a, first_b), (n_a, n_b), text = found
        last = [at - first[g] == n[g] - 1 for at, g, first, n in ((np.arange(len(ids_a)), group_a, first_a, n_a), (np.arange(len(ids_b)), group_b, first_b, n_b))]
        codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + first_b[group_a]] = 2 * ids_a + last[0]
        codes[np.arange(len(ids_b)) + (first_a + n_a)[group_b]] = 2 * (ids_b + len(self.a_size)) + last[1]
        words = list(map(self.written.__getitem__, codes.tolist()))
        cuts = np.append(first_a + first_b, len(codes))[np.searchsorted(text, np.arange(n_texts + 1))].tolist()
        return [hashlib.sha256("".join(words[a:b])[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def links(self, found: Aligned, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of each text's distinct linked id pairs, the pairs, and the number of links of each."""
        (ids_a, ids_b), (group_a, _), (first_a, first_b), (n_a, n_b), text = found
        large = n_a * n_b > LARGE_GROUP
        times = np.where(large, 0, n_b)[group_a]
        of_b = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first_b[group_a], times)
        keys = np.repeat(text[group_a] * self.b.n_pieces * len(self.a_size) + ids_a * self.b.n_pieces, times) + ids_b[of_b]
        keys, counts = np.unique(keys, return_counts=True)
        if large.any():
            # In a large group, distinct ids are paired, not their occurrences.
            held = [(keys, counts)]
            for g in np.flatnonzero(large).tolist():
                a, times_a = np.unique(ids_a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
                b, times_b = np.unique(ids_b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
                pairs = np.add.outer(a * self.b.n_pieces, b).ravel() + text[g] * self.b.n_pieces * len(self.a_size)
                held.append((pairs, np.multiply.outer(times_a, times_b).ravel()))
            every, numbers = (np.concatenate(x) for x in zip(*held, strict=True))
            keys, back = np.unique(every, return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, back, numbers)
        text_of, pairs = np.divmod(keys, self.b.n_pieces * len(self.a_size))
        return np.searchsorted(text_of, np.arange(n_texts + 1)), pairs, counts


@lru_cache(maxsize=1)
def aligner(byte_level: str, piece_level: str) -> Aligner:
    """One aligner for each worker process, kept from task to task."""
    return Aligner(byte_level, piece_level)


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _aligned(byte_level: str, piece_level: str):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, piece_level)
        for part in sliced(batches, "spaced", SLICE_BYTES):
            texts = Texts(part.column("spaced"))
            found = both.align(texts)
            per_group = [*found.n, np.ones(len(found.text), np.int64), found.n[0] * found.n[1]]
            sums = [np.zeros(len(texts), np.int64) for _ in per_group]
            for total, values in zip(sums, per_group, strict=True):
                np.add.at(total, found.text, values)
            bounds, pairs, links = both.links(found, len(texts))
            digests = pa.array(both.checksums(found, len(texts)), pa.string())
            yield pa.record_batch([part.column("text_key"), part.column("copies"), *sums, digests, _lists(bounds, pairs), _lists(bounds, links)], schema=ALIGNED)

    return task


def _flat(batch: pa.RecordBatch, *lists: str) -> list[np.ndarray]:
    """Row and values of every entry of a batch's ``lists``, which have the same lengths."""
    sizes = batch.column(lists[0]).value_lengths().to_numpy(zero_copy_only=False)
    values = [batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in lists]
    return [np.repeat(np.arange(batch.num_rows), sizes), *values]


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, pairs = _flat(batch, "pairs")
        distinct, back = np.unique(pairs, return_inverse=True)
        counts = np.bincount(back, batch.column("copies").to_numpy()[row], len(distinct)).astype(np.int64)
        yield pa.record_batch([distinct, counts], schema=PAIR_COUNTS)


def _looked_up(pairs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
    return at, keys[at] == pairs


def _scores(common):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = common.value
        for batch in batches:
            row, pairs, links = _flat(batch, "pairs", "links")
            if len(keys):
                at, known = _looked_up(pairs, keys)
                gained = [links * known * best[at], links * known * counts[at]]
            else:
                gained = [np.zeros(len(pairs), np.int64)] * 2
            sums = [np.zeros(batch.num_rows, np.int64) for _ in gained]
            for total, values in zip(sums, gained, strict=True):
                np.add.at(total, row, values)
            yield pa.record_batch([batch.column("text_key"), *sums], schema=SCORED)

    return task


def _uncommon(common):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = common.value[0]
        for batch in batches:
            row, pairs, links = _flat(batch, "pairs", "links")
            rest = ~_looked_up(pairs, keys)[1] if len(keys) else np.ones(len(pairs), bool)
            yield pa.record_batch([batch.column("text_key").take(pa.array(row[rest])), pairs[rest], links[rest]], schema=UNCOMMON)

    return task


def _scored(texts: DataFrame, pairs: DataFrame, most: int) -> DataFrame:
    """``text_key, n_best, count_sum`` of every aligned text, from the corpus-wide ``pairs`` (``pair, documents, best``)."""
    top = pairs.orderBy(F.desc("documents"), "pair").limit(most).orderBy("pair").toArrow()
    table = [top[c].to_numpy().astype(np.int64) for c in ("pair", "documents", "best")]
    common = texts.sparkSession.sparkContext.broadcast(table)
    rows = texts.select("text_key", "pairs", "links")
    scores = in_batches(rows, _scores(common), SCORED)
    if len(table[0]) < most:
        return scores
    rest = in_batches(rows, _uncommon(common), UNCOMMON).join(pairs, "pair")
    gained = rest.select("text_key", (F.col("links") * F.col("best")).alias("n_best"), (F.col("links") * F.col("documents")).alias("count_sum"))
    return scores.union(gained).groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_texts(docs: DataFrame, byte_level: str, piece_level: str) -> DataFrame:
    """Each distinct text of ``docs`` (``text``) once, aligned and stored.

    ``text_key`` (its SHA-256), ``copies``, the numbers of tokens, groups and
    links, ``groups_sha256``, and the text's distinct linked id ``pairs`` (A's
    id times B's vocabulary size, plus B's id) with the number of ``links`` of each.
    """
    distinct = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    keyed = distinct.select(F.unhex(F.sha2("text", 256)).alias("text_key"), "copies", F.concat(F.lit(" "), "text").alias("spaced"))
    return stored(in_batches(keyed, _aligned(byte_level, piece_level), ALIGNED), "aligned-texts")


def pair_table(texts: DataFrame, n_pieces: int) -> DataFrame:
    """``pair, documents, best`` of every linked id pair, stored; ``best`` is 1 if no pair of the same id of A has a higher count."""
    counts = stored(in_batches(texts.select("copies", "pairs"), _pair_counts, PAIR_COUNTS).groupBy("pair").agg(F.sum("documents").alias("documents")), "pair-counts")
    own = counts.withColumn("a", F.floor(F.col("pair") / n_pieces))
    most = own.groupBy("a").agg(F.max("documents").alias("most"))  # at most as many rows as A has ids
    return stored(own.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")), "pairs")


def token_alignment(docs: DataFrame, byte_level: str, piece_level: str, common: int = COMMON) -> DataFrame:
    """Alignment of both tokenizers' tokens in every document (``doc_id``, ``text``).

    ``n_a, n_b, n_groups, n_links``: tokens, groups and links of the document.
    ``n_best``: links whose count is the highest of their id of A. ``count_sum``:
    the counts of all its links added up. ``groups_sha256``: checksum of the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have zeros and an
    empty checksum. Repeated rows count as documents of their own. Other columns
    are ignored; an empty table gives no rows.
    """
    from sentencepiece import SentencePieceProcessor

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = aligned_texts(docs, byte_level, piece_level)
    pairs = pair_table(texts, SentencePieceProcessor(model_file=piece_level).get_piece_size())
    measured = texts.select("text_key", "copies", *MEASURES, "groups_sha256").join(_scored(texts, pairs, common), "text_key")
    measured = stored(measured, "measured-texts")
    columns = [*MEASURES, "n_best", "count_sum"]
    n_docs = texts.agg(F.sum("copies")).first()[0] or 0
    is_hot = F.col("copies") > n_docs * HOT_SHARE
    hot = measured.where(is_hot).select("text_key", F.struct(*columns, "groups_sha256").alias("hot"))
    others = measured.where(~is_hot).select("text_key", F.struct(*columns, "groups_sha256").alias("own"))
    keyed = docs.select("doc_id", F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b"")).alias("text_key")).join(F.broadcast(hot), "text_key", "left")
    # Documents that have their measures take a key of their own, so that no key of the second join is frequent.
    own_key = F.when(F.col("hot").isNull() & (F.length("text_key") > 0), F.col("text_key")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    joined = keyed.withColumn("text_key", own_key).join(others, "text_key", "left").withColumn("found", F.coalesce("hot", "own"))
    return joined.select(
        "doc_id",
        *[F.coalesce(F.col(f"found.{c}"), F.lit(0)).cast("long").alias(c) for c in columns],
        F.coalesce("found.groups_sha256", F.lit("")).alias("groups_sha256"),
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer line up in the ``documents`` table."""
    return token_alignment(documents_table(spark, root), tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECE_LEVEL))
