"""Quality rules: basic text statistics and n-gram perplexity within language bands.

Spark counts the byte 4-grams of all documents by language, over 64 classes of
bytes, so a language has 2**24 of them at most. They become a modified
Kneser-Ney model, held as sorted arrays of n-gram keys with their log
probabilities. A document's perplexity must lie inside the band of its
language, which is set from the perplexities of its documents: text that
the language makes far less likely (symbols between words, capitals, tables) is
above it, text that repeats the commonest patterns is below.

A text with many copies must not decide what is usual in its language. Of texts
that are largely alike the bands count one only, and so does the model where they
are more than a thousandth of their language's documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import Texts, in_batches, mix, shingles, sliced, stored

ORDER = 4
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Band edges, in widths of the lower half of a language's distribution (median less 10th percentile).
BAND_BELOW = 6.0
BAND_ABOVE = 8.0
LEAST_WIDTH = 0.05

# Texts that share the least hash of their shingles in one of so many classes count as alike.
SHINGLE_WORDS = 5
HASH_CLASSES = 4
# A least hash that more than this share of a language's documents have; a language has HASH_CLASSES * 1000 of them at most.
HOT_SHARE = 1 / 1000
LAST = np.uint64((1 << 64) - 1)

LIKENESS = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("least", pa.list_(pa.int64()))])
COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
STATISTICS = pa.schema(
    [
        *[("doc_id", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("word_chars", pa.int64())],
        *[("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("bits", pa.float64())],
    ]
)


def _byte_classes() -> np.ndarray:
    """64 classes: each small letter, capitals, digits, white space, common marks, symbols, and bytes of other characters."""
    out = np.full(256, 39, np.int64)
    out[97:123] = np.arange(26)
    out[65:91] = 26
    out[48:58] = 27
    out[[32, 10]] = 28, 29
    out[[46, 44, 39, 45, 33, 63]] = np.arange(30, 36)
    out[[9, 11, 12, 13]] = 36
    out[np.frombuffer(b"#*$%&|<>", np.uint8)] = 37
    out[np.frombuffer(b'"();:/', np.uint8)] = 38
    out[128:] = 40 + np.arange(128) % 24
    return out


CLASS = _byte_classes()
LETTER = (CLASS <= 26) | (CLASS >= 40)
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _least_hashes(texts: Texts) -> np.ndarray:
    """The least shingle hash of each class in every text (``LAST`` if none); of a text too short for shingles, the hash of all of it."""
    words = texts.words()
    h, n = words.hashes(), np.diff(words.bounds)
    least = np.full((len(texts), HASH_CLASSES), LAST, np.uint64)
    if len(h) >= SHINGLE_WORDS:
        found = np.full(len(h), LAST, np.uint64)
        found[: len(h) - SHINGLE_WORDS + 1] = shingles(h, SHINGLE_WORDS)
        found[np.repeat(words.bounds[1:], n) - np.arange(len(h)) < SHINGLE_WORDS] = LAST
        for k in range(HASH_CLASSES):
            mine = np.where(found % np.uint64(HASH_CLASSES) == k, found, LAST)
            least[n > 0, k] = np.minimum.reduceat(mine, words.bounds[:-1][n > 0])
    short = n < SHINGLE_WORDS
    least[short, 0] = texts.span_hashes(texts.bounds[:-1], texts.bounds[1:])[short]
    return least


def _likeness(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in sliced(batches):
        least = _least_hashes(Texts(part.column("text")))
        some = least != LAST
        bounds = np.concatenate([[0], np.cumsum(some.sum(1))]).astype(np.int32)
        yield pa.record_batch([part.column("doc_id"), part.column("lang"), pa.ListArray.from_arrays(bounds, least[some].view(np.int64))], schema=LIKENESS)


def _often_copied(likeness: DataFrame) -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """By language, the least hashes that more than ``HOT_SHARE`` of its documents have, sorted, and the first document of each."""
    size = likeness.groupBy(F.col("lang").alias("of")).agg((F.count("*") * HOT_SHARE).alias("most"))
    values = likeness.select("lang", "doc_id", F.explode("least").alias("value")).groupBy("lang", "value").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    hot = values.join(F.broadcast(size), F.col("lang").eqNullSafe(F.col("of"))).where("n > most and n > 1").select("lang", "value", "first").toPandas()
    out = {}
    for lang, rows in hot.groupby("lang", dropna=False):
        keys, first = rows["value"].to_numpy(np.int64).view(np.uint64), rows["first"].to_numpy(np.int64)
        order = np.argsort(keys)
        out[lang if isinstance(lang, str) else None] = keys[order], first[order]
    return out


def _counted_before(ids: np.ndarray, langs: list, least: np.ndarray, copied: dict) -> np.ndarray:
    """Texts that share an often copied hash with a document that stands for them."""
    out = np.zeros(len(ids), bool)
    for lang in set(langs) & set(copied):
        keys, first = copied[lang]
        mine = np.array([x == lang for x in langs])
        at = np.minimum(np.searchsorted(keys, least[mine]), len(keys) - 1)
        out[mine] = ((keys[at] == least[mine]) & (first[at] != ids[mine][:, None])).any(1)
    return out


def _unlike(likeness: DataFrame) -> DataFrame:
    """``doc_id`` of texts that come first, by id, among all that share any of their least hashes."""
    values = likeness.select("lang", F.explode("least").alias("value"), F.struct("doc_id", F.size("least").alias("n")).alias("doc"))
    first = values.groupBy("lang", "value").agg(F.min("doc").alias("doc"))
    return first.groupBy("doc").agg(F.count("*").alias("times")).where("times = doc.n").select("doc.doc_id")


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram that ends at each byte, and whether it lies in one text."""
    c = CLASS[texts.data]
    out = np.zeros(len(c), np.int64)
    for back in range(ORDER):
        out[back:] |= c[: len(c) - back] << (6 * back)
    begin = np.repeat(texts.bounds[:-1], texts.sizes)
    return out, np.arange(len(c)) - begin >= ORDER - 1


def _count(copied):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for part in sliced(batches):
            texts, langs = Texts(part.column("text")), part.column("lang").to_pylist()
            grams, whole = _grams(texts)
            if copied.value:
                whole &= ~np.repeat(_counted_before(part.column("doc_id").to_numpy(), langs, _least_hashes(texts), copied.value), texts.sizes)
            for lang in set(langs):
                of_lang = np.repeat(np.array([x == lang for x in langs]), texts.sizes)
                found, n = np.unique(grams[whole & of_lang], return_counts=True)
                both = np.concatenate([totals.get(lang, np.zeros((0, 2), np.int64)), np.stack([found, n], 1)])
                keys, back = np.unique(both[:, 0], return_inverse=True)
                totals[lang] = np.stack([keys, np.bincount(back, both[:, 1], len(keys)).astype(np.int64)], 1)
        for lang, t in totals.items():
            yield pa.record_batch([pa.array([lang] * len(t), pa.string()), t[:, 0].copy(), t[:, 1].copy()], schema=COUNTS)

    return task


class KneserNey:
    """Modified Kneser-Ney probabilities of 4-grams, looked up in sorted arrays of n-gram keys."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        keys, n = grams[order], counts[order].astype(np.float64)
        levels = [(keys, n)]
        for k in range(ORDER - 1, 0, -1):  # lower orders count the different n-grams they continue
            shorter, times = np.unique(levels[-1][0] & ((1 << 6 * k) - 1), return_counts=True)
            levels.append((shorter, times.astype(np.float64)))
        below_keys, below = np.arange(1), np.array([1 / 64])
        self.levels = []
        for keys, n in reversed(levels):
            ones, twos, threes, fours = (max(1.0, float((n == i).sum())) for i in (1, 2, 3, 4))
            y = ones / (ones + 2 * twos)
            discounts = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
            off = np.clip(discounts, 0.05, [0.05, 0.95, 1.9, 2.9])[np.minimum(n, 3).astype(int)]
            contexts, back = np.unique(keys >> 6, return_inverse=True)
            total, freed = np.bincount(back, n), np.bincount(back, off)
            rest = freed / total
            suffix = keys & ((1 << 6 * len(self.levels)) - 1) if self.levels else np.zeros(len(keys), np.int64)
            lower = below[np.searchsorted(below_keys, suffix)]
            below_keys, below = keys, (n - off) / total[back] + rest[back] * lower
            self.levels.append((keys, np.log2(below), contexts, np.log2(rest)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Minus the base-2 log probability of the last symbol of each 4-gram after the others."""
        out, open_, at_level = np.zeros(len(grams)), np.arange(len(grams)), grams
        for k in range(ORDER - 1, -1, -1):
            keys, logs, contexts, rests = self.levels[k]
            at = np.minimum(np.searchsorted(keys, at_level), len(keys) - 1)
            known = keys[at] == at_level
            out[open_[known]] -= logs[at[known]]
            open_, at_level = open_[~known], at_level[~known]
            if not len(open_):
                return out
            context = at_level >> 6
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[open_] -= np.where(contexts[at] == context, rests[at], 0.0)
            at_level = at_level & ((1 << 6 * k) - 1)
        out[open_] += 6
        return out


def language_models(docs: DataFrame, likeness: DataFrame) -> dict[str | None, KneserNey]:
    """A model of each value of ``lang`` from all texts of ``docs``, one for each often copied text."""
    copied = docs.sparkSession.sparkContext.broadcast(_often_copied(likeness))
    counts = in_batches(docs.select("doc_id", "text", "lang"), _count(copied), COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    out = {}
    for lang in counts["lang"].unique().to_pylist():
        rows = np.array([x == lang for x in counts["lang"].to_pylist()])
        out[lang] = KneserNey(counts["gram"].to_numpy()[rows], counts["n"].to_numpy()[rows])
    return out


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def _repeated_lines(texts: Texts, words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, by text."""
    if not len(words):
        return np.zeros(len(texts), np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    text = np.searchsorted(texts.bounds[1:], starts, "right")
    text = np.minimum(text, len(texts) - 1)
    ends = np.minimum(np.append(starts[1:] - 1, len(texts.data)), texts.bounds[text + 1])
    ends = np.where(np.append(starts[1:], -1) == texts.bounds[text + 1], texts.bounds[text + 1], ends)
    ends = np.where((ends > starts) & (texts.data[np.maximum(ends - 1, 0)] == 10), ends - 1, ends)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = np.unique(np.stack([text.astype(np.uint64), texts.span_hashes(starts, ends)], 1), axis=0)
    return np.bincount(text, minlength=len(texts)) - np.bincount(keys[:, 0].astype(np.int64), minlength=len(texts))


def _repeated_words(words) -> np.ndarray:
    """Words inside 3-word windows that their text has twice or more, by text."""
    bounds, h = words.bounds, words.texts.span_hashes(words.start, words.end)
    if len(h) < 3:
        return np.zeros(len(bounds) - 1, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[2:] == text[:-2]
    windows = np.flatnonzero(inside)
    keys = mix(shingles(h, 3)[inside] + mix(text[windows].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(h), bool)
    for i in range(3):
        covered[windows[again] + i] = True
    return _sums(covered.astype(np.int64), bounds)


def _measure(models):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            texts = Texts(part.column("text"))
            words, data = texts.words(), texts.data
            in_word = np.zeros(len(data) + 1, np.int8)
            in_word[words.start] += 1
            np.subtract.at(in_word, words.end, 1)
            letters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)
            grams, whole = _grams(texts)
            langs, bits, n = part.column("lang").to_pylist(), np.zeros(len(data)), _sums(LETTER[data].astype(np.int64), texts.bounds)
            of_byte = np.repeat(np.arange(len(texts)), texts.sizes)
            for lang in set(langs):
                mine = whole & np.array([x == lang for x in langs])[of_byte]
                if lang in models.value and mine.any():
                    bits[mine] = models.value[lang].bits(grams[mine])
            columns = [
                *[part.column("doc_id"), part.column("lang"), np.diff(words.bounds), _sums(letters.astype(np.int64), texts.bounds)],
                *[_sums(SYMBOL[data].astype(np.int64), texts.bounds), _repeated_lines(texts, words), _repeated_words(words)],
                pa.array(_sums(bits, texts.bounds) / np.maximum(n, 1)),
            ]
            yield pa.record_batch(columns, schema=STATISTICS)

    return task


def text_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id, n_words, word_chars`` (code points in words),
    ``n_symbols`` (characters ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in 3-word windows
    that the text has twice or more), ``base_failed`` (under 50 words, or over
    half of the words repeated), ``kept`` and ``perplexity`` (per letter byte,
    so that what stands between letters adds to it). A null or
    empty text has no words and isn't kept. Rows without ``lang`` are a language
    of their own. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"))
    likeness = stored(in_batches(docs, _likeness, LIKENESS), "likeness")
    models = docs.sparkSession.sparkContext.broadcast(language_models(docs, likeness))
    found = stored(in_batches(docs, _measure(models), STATISTICS), "text-quality")
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    found = found.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
    usual = found.where(~F.col("base_failed"))
    usual = usual.join(_unlike(likeness.join(usual.select("doc_id"), "doc_id", "left_semi")), "doc_id", "left_semi")
    usual = usual.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("bits", [0.1, 0.5], 10_000).alias("q"))
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_WIDTH))
    bands = usual.select("of", (F.col("q")[1] - BAND_BELOW * width).alias("low"), (F.col("q")[1] + BAND_ABOVE * width).alias("high"))
    placed = found.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    return placed.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
        (~F.col("base_failed") & F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(False))).alias("kept"),
        F.pow(F.lit(2.0), "bits").alias("perplexity"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdicts of the ``documents`` table."""
    return text_quality(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
