"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders the shingles; a document's sketch is its ``SKETCH``
least values. Documents with equal shingle sets form a class at once, and one
of each class goes on. Inverted lists of sketch values bring candidates
together: a document enters the lists of its rarest values only, enough of them
that two similar sketches must meet in one, which keeps it out of lists of
passages that everybody shares. In each list documents are first compared with
the list's least document, then with others chosen by hash. Pairs inside a list
are formed only between documents that this left in different components, so a
large group of copies never makes all its pairs. The sketch of the union filters candidates, and the
full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pnlcube.llm.components import components
from pnlcube.llm.text import Texts, documents_table, id_and_text, in_batches, mix, of_documents, shingles, sliced, stored, stored_result

WORDS = 5
PERCENT = 75
SKETCH = 32
# Two sets of 75 % similarity or more share 13 of 32 sketch values but for a chance below one in a million.
LEAST_SHARED = 13
# The least share of the union's sketch that both have; 4.9 standard deviations below 75 %.
LEAST_ESTIMATE = 0.375
LEADER_ROUNDS = 2
# Lists of more documents are compared block by block, on longer sketches.
SHORT_LIST = 16
BLOCK_DOCS = 1024
# Values of a long sketch, 32 bits each; sets up to this size are compared whole.
WIDE_SKETCH = 512
# The least share of the union's values, 512 at least, that both have; 6 standard deviations below 75 %.
LEAST_WIDE_ESTIMATE = 0.63
# Different shingles can agree in 32 bits, which moves a share by less than this.
ROUNDING = 0.01
LAST = np.uint64((1 << 64) - 1)

SKETCHES = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("sum1", pa.int64()), ("sum2", pa.int64()), ("sketch", pa.list_(pa.int64()))]
)
WIDE = pa.schema([("doc_id", pa.int64()), ("wide", pa.list_(pa.int32()))])
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = Texts(column).words()
    h = found.hashes()
    return [np.unique(shingles(h[a:b], words), sorted=True) for a, b in zip(found.bounds, found.bounds[1:])]


def _sketches(words: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            sets = shingle_sets(part.column("text"), words)
            sums = [(s.sum(dtype=np.uint64), mix(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)) for s in sets]
            sums = np.array(sums, np.uint64).view(np.int64)
            sketch = pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([part.column("doc_id"), np.array([len(s) for s in sets]), sums[:, 0].copy(), sums[:, 1].copy(), sketch], schema=SKETCHES)

    return task


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sketches as rows of ``SKETCH`` values, short ones filled up with the largest number, and their sizes."""
    sizes = column.value_lengths().to_numpy()
    out = np.full((len(column), SKETCH), LAST, np.uint64)
    out[np.arange(SKETCH) < sizes[:, None]] = column.flatten().to_numpy().view(np.uint64)
    return out, sizes


def _similar_sketches(percent: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, n_x), (y, n_y) = _padded(batch.column("sketch_a")), _padded(batch.column("sketch_b"))
            union = np.sort(np.concatenate([x, y], axis=1), axis=1)
            again = np.zeros(union.shape, bool)
            again[:, 1:] = (union[:, 1:] == union[:, :-1]) & (union[:, 1:] != LAST)
            place = np.cumsum(~again, axis=1)
            cut = (n_x == SKETCH) | (n_y == SKETCH)
            both = (again & (place <= np.where(cut, SKETCH, 2 * SKETCH)[:, None])).sum(axis=1)
            size = n_x + n_y - again.sum(axis=1)
            keep = np.where(cut, both >= LEAST_ESTIMATE * np.minimum(size, SKETCH), 100 * both >= percent * size)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return task


def _similar_texts(words: int, percent: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text_a", 1 << 20):
            bs = part.column("b").to_numpy()
            fresh = np.flatnonzero(np.diff(bs, prepend=bs[0] - 1))  # rows come sorted by b: each of its sets is made once
            right = shingle_sets(part.column("text_b").take(pa.array(fresh)), words)
            which = np.searchsorted(fresh, np.arange(len(bs)), "right") - 1
            keep = []
            for x, w in zip(shingle_sets(part.column("text_a"), words), which.tolist(), strict=True):
                both = len(np.intersect1d(x, right[w], True))
                keep.append(100 * both >= percent * (len(x) + len(right[w]) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return task


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    likely = stored(in_batches(pairs.select("a", "b", "sketch_a", "sketch_b"), _similar_sketches(percent), PAIRS), "likely")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(of_documents(docs, ids), "compared")
    for side in ("a", "b"):
        likely = likely.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    ordered = likely.select("a", "b", "text_a", "text_b").sortWithinPartitions("b")
    return stored(in_batches(ordered, _similar_texts(words, percent), PAIRS), "links")


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """``value, doc_id, n``: each document under its rarest sketch values that others have too."""
    values = sets.select("doc_id", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("docs"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("docs", "value"))
    full = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    # A whole set's partner can be larger than a sketch; the set must then do without the values cut off there.
    cut = F.floor(F.col("n") * 100 / percent) - SKETCH + 1
    most = F.when(F.col("n") <= SKETCH, F.greatest(full, cut)).otherwise(SKETCH - LEAST_SHARED + 1)
    return stored(
        values.join(common, "value").withColumn("rank", rank).where((F.col("rank") <= most) & (F.col("docs") > 1)).select("value", "doc_id", "n"),
        "lists",
    )


def _sizes_fit(x: str, y: str, percent: int) -> Column:
    """Sets of these sizes can be similar enough at all."""
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def _with_leaders(placed: DataFrame, order: Column, percent: int) -> DataFrame:
    """Pairs of each list's documents with the one that comes first in ``order``, unless a component has both."""
    first = placed.groupBy("value").agg(F.min_by(F.struct("doc_id", "n", "component"), order).alias("first"))
    pairs = placed.join(first, "value").where(F.col("component") != F.col("first.component"))
    pairs = pairs.where(_sizes_fit("n", "first.n", percent))
    return pairs.select(F.greatest("doc_id", "first.doc_id").alias("a"), F.least("doc_id", "first.doc_id").alias("b")).distinct()


def _open_lists(lists: DataFrame, joined: DataFrame) -> DataFrame:
    """The lists whose documents are in several components so far, with these components."""
    placed = lists.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("value").agg(F.count("*").alias("docs"), F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(placed.join(several.where("low != high").select("value", "docs"), "value"), "open-lists")


def _across(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs inside a short list whose documents are in different components."""
    x, y = placed.alias("x"), placed.alias("y")
    pairs = x.join(y, F.col("x.value") == F.col("y.value")).where("x.doc_id > y.doc_id and x.component != y.component")
    pairs = pairs.where(_sizes_fit("x.n", "y.n", percent))
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """The upper halves of the least values of a sorted set."""
    return (shingles[:WIDE_SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _wide_sketches(words: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            values = [wide_sketch(s) for s in shingle_sets(part.column("text"), words)]
            yield pa.record_batch([part.column("doc_id"), pa.array(values, pa.list_(pa.int32()))], schema=WIDE)

    return task


def _alike_in_block(percent: int):
    def task(block: pa.Table) -> pa.Table:
        docs, component, n = (block[c].to_numpy() for c in ("doc_id", "component", "n"))
        wide = block["wide"].combine_chunks()
        sizes = wide.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(docs)), sizes)
        _, column, times = np.unique(wide.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = np.cumsum(times > 1) - 1
        some = times[column] > 1
        owner, column = owner[some], common[column[some]]
        shared = np.zeros((len(docs), len(docs)), np.float32)
        for at in range(0, int((times > 1).sum()), 1024):
            part = (column >= at) & (column < at + 1024)
            has = np.zeros((len(docs), 1024), np.float32)
            has[owner[part], column[part] - at] = 1
            shared += has @ has.T
        # Each pair is compared up to where the shorter of its sketches ends, so that both are whole there.
        values, ends = wide.flatten().to_numpy().view(np.uint32), np.cumsum(sizes)
        last = np.where(n > WIDE_SKETCH, values[ends - 1], np.uint32((1 << 32) - 1))
        within = np.stack([np.searchsorted(values[end - size : end], last, "right") for size, end in zip(sizes, ends, strict=True)])
        alike = shared / (within + within.T - shared)
        whole = n <= WIDE_SKETCH
        near = alike >= np.where(whole[:, None] & whole, percent / 100 - ROUNDING, LEAST_WIDE_ESTIMATE)
        a, b = np.nonzero(near & (component[:, None] != component) & (docs[:, None] > docs))
        return pa.table([docs[a], docs[b]], schema=PAIRS)

    return task


def _across_long(placed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Similar pairs inside long lists whose documents are in different components.

    A list is cut into blocks by hash; each pair of blocks is compared in one
    task as a product of matrices, so pairs that aren't alike are never rows.
    """
    ids = placed.select("doc_id").distinct()
    wide = stored(in_batches(of_documents(docs, ids), _wide_sketches(words), WIDE), "wide-sketches")
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).join(wide, "doc_id")
    dealt = dealt.select("value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "component", "n", "wide")
    return dealt.groupBy("value", "low", "high").applyInArrow(_alike_in_block(percent), from_arrow_schema(PAIRS)).distinct()


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    sketches = stored(in_batches(docs, _sketches(words), SKETCHES), "sketches")
    key = ["n", "sum1", "sum2"]
    classes = stored(sketches.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.min_by("sketch", "doc_id").alias("sketch")), "classes")
    sets = classes.select(F.col("class_id").alias("doc_id"), "n", "sketch")
    lists = _lists(sets, percent)

    placed = lists.withColumn("component", F.col("doc_id"))
    links = _confirmed(_with_leaders(placed, F.col("doc_id"), percent), sets, docs, words, percent)
    joined = components(links)
    for turn in range(LEADER_ROUNDS):
        placed = _open_lists(lists, joined)
        chosen = F.xxhash64("value", "doc_id", F.lit(turn))
        joined = components(joined.union(_confirmed(_with_leaders(placed, chosen, percent), sets, docs, words, percent)))
    placed = _open_lists(lists, joined)
    pairs = _across(placed.where(F.col("docs") <= SHORT_LIST), percent)
    long = placed.where(F.col("docs") > SHORT_LIST)
    if not long.isEmpty():
        pairs = pairs.union(_across_long(long, docs, words, percent)).distinct()
    joined = components(joined.union(_confirmed(pairs, sets, docs, words, percent))).withColumnRenamed("node", "class_id")
    found = classes.select(*key, "class_id").join(joined, "class_id", "left")
    found = found.select(*key, F.coalesce("component", "class_id").alias("component"))
    out = sketches.select("doc_id", *key).distinct().join(found, key, "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``words``-word shingles, A-Z lower-cased. A text with fewer words is
    one shingle; without words, or null, it has none and is linked with nothing.
    ``component_id`` is the least ``doc_id`` that links lead to, and ``kept``
    marks that document. Other columns are ignored, repeated rows of a
    ``doc_id`` count as one document, and an empty table gives no rows.
    """
    docs = id_and_text(docs)
    return stored_result(docs.sparkSession, lambda: _grouped(docs, words, percent), "near-duplicates")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(documents_table(spark, root))
