"""Removal of passages that an earlier document has too, by suffix sorting.

A passage counts from ``LENGTH`` bytes on. Every window of that length has an
anchor, the 20-byte gram of least hash in it, so equal windows have equal
anchors. Only stretches around anchors that several documents share go on; they
are dealt out by anchor, which brings all copies of a window together. What a
task already sees repeated in its own slice of documents isn't compared again,
so a passage that very many documents have doesn't gather in one place.

For stretches that are alike only in part a suffix array is built in two stages. Suffixes smaller than their
successor are sorted directly. The others follow from them: when buckets of
equal first byte are scanned in order, each suffix found puts the one that
starts a byte earlier next in its own bucket. Neighbours in the array with a
common prefix of ``LENGTH`` bytes are copies, and all but those of the least
document are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pnlcube.llm.text import Texts, documents_table, id_and_text, in_batches, mix, sliced, stored

LENGTH = 50
GRAM = 20
# Anchors are compared bucket by bucket; below that, 32 bits tell them apart.
BUCKET_BITS = 10
SORTED_BYTES = 1 << 22

# Columns of many anchors, packed by ``_packed``. A negative ``starts`` value (its complement) marks an anchor already known to be shared.
ANCHORS = pa.schema([("bucket", pa.int32()), ("anchors", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())])
SHARED = pa.schema([("doc_id", pa.int64()), ("start", pa.int32())])
# Without its bytes, a stretch is one that a smaller document is known to have too; its anchor is random then.
STRETCHES = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("stretch", pa.binary())])
CUTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def anchor_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, text, first and last window start of each run of windows with one anchor."""
    grams = texts.gram_hashes(GRAM)
    wide = LENGTH - GRAM + 1
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    if wide > span:
        least = np.minimum(least[: -(wide - span)], least[wide - span :]) if len(least) > wide - span else least[:0]
    text = np.repeat(np.arange(len(texts)), texts.sizes)[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + LENGTH <= texts.bounds[text + 1])
    at = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[inside][1:] != text[inside][:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1 if len(first) else first
    return grams[at[first]].view(np.int64), text[inside[first]], inside[first], inside[last]


def _scattered(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A random value for each place in a document."""
    return mix(mix(docs.view(np.uint64)) ^ starts.astype(np.uint64)).view(np.int64)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and the run of each value."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _packed(values: np.ndarray) -> bytes:
    """Values with their first bytes together, then their second and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column of ``_packed`` arrays."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in sliced(batches):
        texts, ids = Texts(part.column("text")), part.column("doc_id").to_numpy()
        anchor, text, first, _ = anchor_runs(texts)
        docs, start = ids[text], (first - texts.bounds[text]).astype(np.int32)
        order = np.argsort(anchor, kind="stable")
        begin, group = _groups(anchor[order])
        other = docs[order] != docs[order[begin]][group]
        # An anchor of several documents here goes on for two of them; its other places need no more proof.
        known = np.zeros(len(begin), bool)
        known[group[other]] = True
        known = known[group]
        known[begin] = False
        at = np.flatnonzero(other)
        known[at[_groups(group[at])[0]]] = False
        known = order[known]
        anchor[known] = _scattered(docs[known], start[known])
        start[known] = ~start[known]
        bucket = (mix(anchor.view(np.uint64)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        begin, _ = _groups(bucket[order])
        columns = [anchor.astype(np.int32)[order], docs[order], start[order]]
        packed = [pa.array([_packed(x) for x in np.split(c, begin[1:])][: len(begin)], pa.binary()) for c in columns]
        yield pa.record_batch([bucket[order[begin]], *packed], schema=ANCHORS)


def _shared(bucket: pa.Table) -> pa.Table:
    """Places of a bucket's anchors that several documents have."""
    anchor, docs, start = _unpacked(bucket["anchors"], np.int32), _unpacked(bucket["docs"], np.int64), _unpacked(bucket["starts"], np.int32)
    known = start < 0
    order = np.flatnonzero(~known)
    order = order[np.argsort(anchor[order])]
    begin, group = _groups(anchor[order])
    if len(order):
        several = np.minimum.reduceat(docs[order], begin) != np.maximum.reduceat(docs[order], begin)
        order = order[several[group]]
    return pa.table([np.concatenate([docs[known], docs[order]]), np.concatenate([~start[known], start[order]])], schema=SHARED)


def repeated_whole(stretches: Texts, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the very same stretch."""
    if not len(docs):
        return np.zeros(0, bool)
    h = stretches.span_hashes(stretches.bounds[:-1], stretches.bounds[1:])
    order = np.lexsort((docs, h))
    begin, group = _groups(h[order])
    least = np.empty(len(docs), np.int64)
    least[order] = order[begin][group]
    again = np.flatnonzero((docs > docs[least]) & (stretches.sizes == stretches.sizes[least]))
    out = np.zeros(len(docs), bool)
    if len(again):  # equal hashes aren't proof
        sizes = stretches.sizes[again]
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        one, two = (stretches.data[np.repeat(stretches.bounds[x], sizes) + inside] for x in (again, least[again]))
        out[again] = np.logical_and.reduceat(one == two, begins)
    return out


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in sliced(batches):
        texts, ids = Texts(part.column("text")), part.column("doc_id").to_numpy()
        anchor, text, first, last = anchor_runs(texts)
        lists = part.column("starts")
        owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        shared = np.zeros(len(texts.data) + 1, bool)
        shared[texts.bounds[owner] + lists.flatten().to_numpy()] = True
        shared = shared[first]
        anchor, text, first, last = anchor[shared], text[shared], first[shared], last[shared]
        docs, start, end = ids[text], first - texts.bounds[text], last + LENGTH - texts.bounds[text]
        again = repeated_whole(Texts(texts.spans(first, last + LENGTH)), docs)
        anchor[again] = _scattered(docs[again], start[again])
        kept = np.flatnonzero(~again)
        place = np.where(again, 0, np.cumsum(~again) - 1)
        stretch = texts.spans(first[kept], last[kept] + LENGTH).take(pa.array(place, mask=again))
        yield pa.record_batch([anchor, docs, start, end, stretch], schema=STRETCHES)


def suffix_array(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes of ``text`` (last value 0) in the order of their first ``length`` bytes, and words of 8 bytes to compare."""
    n = len(text)
    word = np.zeros(n + length + 8, np.uint64)
    padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    for i in range(8):
        word |= padded[i : i + len(word)].astype(np.uint64) << np.uint64(56 - 8 * i)
    words = [word[i : i + n] for i in [*range(0, length - 8, 8), length - 8]]

    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # a run of equal bytes is decided by what follows it
    follows = np.append(text[1:], 0)[change[np.searchsorted(change, np.arange(n))]]
    smaller = (follows > text) | (text == 0)

    direct = np.flatnonzero(smaller)
    order = direct[np.argsort(words[0][direct])]
    at, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for last, word in zip(words, words[1:], strict=False):  # only suffixes that agree so far are sorted by the next word
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = (group[1:] == group[:-1]) & (last[order[at[1:]]] == last[order[at[:-1]]])
        tied = same[:-1] | same[1:]
        at, group = at[tied], np.cumsum(~same[:-1])[tied]
        order[at] = order[at][np.lexsort((word[order[at]], group))]

    begins = np.searchsorted(text[order], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        found = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        parts = []
        while len(found):
            parts.append(found)
            before = found - 1
            before = before[before >= 0]
            found = before[(text[before] == byte) & ~smaller[before]]
        bucket = np.concatenate([*parts, order[begins[byte] : begins[byte + 1]]])
        out.append(bucket)
        before = bucket - 1
        before = before[before >= 0]
        before = before[(text[before] > byte) & ~smaller[before]]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            values, cuts = np.unique(text[before], return_index=True)
            for value, some in zip(values.tolist(), np.split(before, cuts[1:]), strict=True):
                induced[value].append(some)
    return np.concatenate(out), words


def repeated_windows(stretches: Texts, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows that a smaller document has too, and starts of the first of each kind of window."""
    sizes = stretches.sizes
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    text = np.zeros(len(stretches.data) + len(sizes), np.uint8)
    place = np.arange(len(stretches.data)) + stretch
    text[place] = stretches.data + 1  # UTF-8 has no byte 255, and 0 ends each stretch
    order, words = suffix_array(text)
    back = np.full(len(text), -1, np.int64)
    whole = np.arange(len(stretches.data)) + LENGTH <= stretches.bounds[stretch + 1]
    back[place[whole]] = np.flatnonzero(whole)
    order = order[back[order] >= 0]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([w[order[1:]] != w[order[:-1]] for w in words])
    at = back[order]
    doc = docs[stretch[at]]
    groups = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(doc, groups), np.diff(np.append(groups, len(order)))) if len(order) else doc
    return at[doc > least], at[doc == least]


def _cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def work(table: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Spans to cut, and the stretches that hold the first copy of something under the last anchor."""
        whole = repeated_whole(Texts(table["stretch"].combine_chunks()), table["doc_id"].to_numpy())
        gone, table = table.filter(pa.array(whole)).select(CUTS.names), table.filter(pa.array(~whole))
        anchors, docs = table["anchor"].to_numpy(), table["doc_id"].to_numpy()
        begin, group = _groups(anchors)
        several = np.minimum.reduceat(docs, begin) != np.maximum.reduceat(docs, begin)
        several[-1] = True
        table = table.filter(pa.array(several[group]))
        anchors, docs, starts = (table[c].to_numpy() for c in ("anchor", "doc_id", "start"))
        stretches = Texts(table["stretch"].combine_chunks())
        again, first = repeated_windows(stretches, docs)
        again.sort()
        stretch = np.searchsorted(stretches.bounds, again, "right") - 1
        new = np.ones(len(again), bool)
        new[1:] = (np.diff(again) > 1) | (np.diff(stretch) > 0)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(again))[: len(begin)] - 1
        shift = starts[stretch[begin]] - stretches.bounds[stretch[begin]]
        cuts = pa.table([docs[stretch[begin]], again[begin] + shift, again[end] + shift + LENGTH], schema=CUTS)
        needed = np.unique(np.searchsorted(stretches.bounds, first, "right") - 1)
        return pa.concat_tables([gone, cuts]), table.take(pa.array(needed[anchors[needed] == anchors[-1]]))

    held, size = [], 0
    for batch in batches:
        known = batch.column("stretch").is_null()
        yield batch.filter(known).select(CUTS.names)
        batch = batch.filter(pc.invert(known))
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size >= SORTED_BYTES:
            # Rows come by anchor and document: what was first here is all that later rows of the last anchor need.
            cuts, rest = work(pa.concat_tables(held))
            yield from cuts.to_batches()
            held, size = [rest], 0
    if held and sum(t.num_rows for t in held):
        yield from work(pa.concat_tables(held))[0].to_batches()


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "starts", "ends")), strict=True):
            raw = text.encode()
            change = np.zeros(len(raw) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((doc, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RESULT, strict=True)], schema=RESULT)


def _shared_places(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id, starts``: where documents have anchors that others have too; ``copies`` are left out."""
    places = in_batches(docs, _anchors, ANCHORS).groupBy("bucket").applyInArrow(_shared, from_arrow_schema(SHARED))
    return places.repartition("doc_id").join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def _cuts_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, starts, ends``: the spans that smaller documents have too."""
    stretches = in_batches(docs.join(places, "doc_id"), _stretches, STRETCHES)
    ordered = stretches.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return in_batches(ordered, _cuts, CUTS).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document once repeated passages are cut.

    A byte is removed if a 50-byte string over it also starts in a document with
    a smaller ``doc_id``. Texts are taken as UTF-8; a null text is empty, has
    nothing removed and the hash of no bytes. ``doc_id`` must tell rows apart.
    Other columns are ignored; an empty table gives no rows.
    """
    docs = id_and_text(docs)
    found = stored(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest")), "digests")
    # A copy of a whole text goes entirely, and only its first copy needs comparing with other texts.
    first = found.where(f"n_bytes >= {LENGTH}").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    found = found.join(first.select("digest", "first"), "digest", "left")
    found = stored(found.withColumn("copy", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))), "copies")

    cuts = stored(_cuts_of(docs, stored(_shared_places(docs, found.where("copy").select("doc_id")), "shared-places")), "cuts")

    changed = in_batches(docs.join(cuts, "doc_id"), _without, RESULT)
    rest = found.join(cuts.select("doc_id"), "doc_id", "left_anti").select(
        *["doc_id", "n_bytes", F.when(F.col("copy"), F.col("n_bytes")).otherwise(0).alias("n_removed")],
        *[F.col("copy").cast("long").alias("n_spans"), F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.col("digest")).alias("kept_sha256")],
    )
    return changed.union(rest)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document of the ``documents`` table without passages of earlier ones."""
    return without_repeats(documents_table(spark, root))
