"""Language identification with spans of mixed-language text.

Every word gets a score for each language: the log probability of its byte
trigrams, learnt from labelled documents. The scripts of a word's characters
narrow the languages first: one that doesn't write a script can't have the
word. The best path through a text (Viterbi) then labels its words, paying a
penalty at each change of language, so that single odd words don't make spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import LOWER, SPACE, Texts, Words, in_batches, sliced

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
LEAST_SCRIPT_SHARE = 0.01

COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
SPANS = pa.schema(
    [
        *[("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())],
        ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
    ]
)

# First code points of scripts, in order, with a number for each script; 0 is none of these.
SCRIPT_STARTS = [
    *[(0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x2B0, 0), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5)],
    *[(0x600, 6), (0x700, 0), (0x900, 7), (0x980, 8), (0xA00, 9), (0xB80, 10), (0xC00, 11), (0xE00, 12), (0xE80, 0), (0x10A0, 13)],
    *[(0x1100, 14), (0x1200, 15), (0x1380, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 16), (0x3100, 0), (0x3400, 17)],
    *[(0xA000, 0), (0xAC00, 14), (0xD7B0, 0), (0xF900, 17), (0xFB00, 0), (0x20000, 17), (0x30000, 0)],
]
OTHER_SCRIPT, N_SCRIPTS = 18, 19


@lru_cache(maxsize=1)
def _script_bits() -> np.ndarray:
    """A bit for the script of every code point that is a letter, and 1 for all else: signs and digits of a script aren't letters."""
    starts, script = np.array(SCRIPT_STARTS).T
    found = np.repeat(np.where(script == 0, OTHER_SCRIPT, script), np.diff(np.append(starts, 0x110000)))
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letter, 1 << found, 1).astype(np.int32)


def script_sets(words: Words) -> np.ndarray:
    """The scripts of each word's letters, a bit for each; other characters set bit 0."""
    d = words.texts.data.astype(np.int64)
    if not len(words):
        return np.zeros(0, np.int64)
    code = d.copy()
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        at = np.flatnonzero(d >= low)
        at = at[at + size <= len(d)]
        value = d[at] & mask
        for i in range(1, size):
            value = value << 6 | d[at + i] & 0x3F
        code[at] = value
    bit = np.where(d & 0xC0 == 0x80, 0, _script_bits()[code])
    bit[SPACE[words.texts.data]] = 0
    return np.bitwise_or.reduceat(bit, words.start)


def _grams(texts: Texts) -> np.ndarray:
    """The trigram around each byte, white space and the ends of texts written as 0."""
    d = np.where(SPACE[texts.data], 0, LOWER[texts.data]).astype(np.int64)
    before, after = np.roll(d, 1), np.roll(d, -1)
    filled = np.flatnonzero(texts.sizes)
    before[texts.bounds[filled]] = 0
    after[texts.bounds[filled + 1] - 1] = 0
    return before << 16 | d << 8 | after


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in sliced(batches):
        langs, texts = part.column("lang").to_pylist(), Texts(part.column("text"))
        grams, of_byte = _grams(texts), np.repeat(np.arange(len(texts)), texts.sizes)
        words = texts.words()
        sets = script_sets(words)
        for lang in set(langs):
            mine = np.array([x == lang for x in langs])
            found, n = np.unique(grams[mine[of_byte] & (grams & 0xFF00 != 0)], return_counts=True)
            own = sets[np.repeat(mine, np.diff(words.bounds))]
            scripts = np.array([(own >> s & 1).sum() for s in range(N_SCRIPTS)])
            keys = np.concatenate([found, -1 - np.arange(N_SCRIPTS)])  # below zero: words with a script
            yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), keys, np.concatenate([n, scripts])], schema=COUNTS)


class LanguageModel:
    """Trigram scores of each language and the scripts that it writes."""

    def __init__(self, langs: list[str], grams: np.ndarray, counts: np.ndarray, of: np.ndarray):
        self.langs = langs
        self.grams = np.unique(grams[grams >= 0])
        table = np.zeros((len(self.grams) + 1, len(langs)))
        real = grams >= 0
        table[np.searchsorted(self.grams, grams[real]), of[real]] = counts[real]
        self.logs = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(table))).astype(np.float32)
        scripts = np.zeros((len(langs), N_SCRIPTS))
        scripts[of[~real], -1 - grams[~real]] = counts[~real]
        writes = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
        self.writes = (writes << np.arange(N_SCRIPTS)).sum(1) | 1

    def _rows(self) -> np.ndarray:
        if not hasattr(self, "rows"):  # made in the worker: a row of ``logs`` for every trigram of bytes
            self.rows = np.full(1 << 24, len(self.grams), np.int32)
            self.rows[self.grams] = np.arange(len(self.grams))
        return self.rows

    def scores(self, words: Words) -> np.ndarray:
        """A score for each word and language."""
        rows = self._rows()[_grams(words.texts)]
        sets = script_sets(words)
        out = np.empty((len(words), len(self.langs)))
        for k, writes in enumerate(self.writes):
            total = np.zeros(len(rows) + 1)
            np.cumsum(self.logs[:, k][rows], out=total[1:])
            out[:, k] = total[words.end] - total[words.start]
        foreign = (sets[:, None] & ~self.writes) != 0
        out[foreign & ~foreign.all(1, keepdims=True)] -= 1e3
        return out


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the path with the highest sum of ``scores``, less ``penalty`` for each change."""
    best = int(scores.sum(0).argmax())
    gain = np.zeros_like(scores, shape=(len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, best : best + 1], 0, out=gain[1:])
    # The best language alone is the best path if no stretch in another makes up for one change,
    # and no first and last stretch together do, which covers paths without the best language.
    stretch = (gain - np.minimum.accumulate(gain, 0)).max()
    if stretch <= penalty and gain.max() + (gain[-1] - gain).max() <= penalty:
        return np.full(len(scores), best)
    here, back = scores[0].copy(), np.zeros(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for t in range(1, len(scores)):
        top = int(here.argmax())
        change = here[top] - penalty > here
        back[t] = np.where(change, top, stay)
        here = np.where(change, here[top] - penalty, here) + scores[t]
    out = np.empty(len(scores), np.int64)
    out[-1] = here.argmax()
    for t in range(len(scores) - 1, 0, -1):
        out[t - 1] = back[t, out[t]]
    return out


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of all rows that have both."""
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    found = in_batches(rows, _count, COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(found["lang"].unique().to_pylist())
    of = np.array([names.index(x) for x in found["lang"].to_pylist()], np.int64)
    return LanguageModel(names, found["gram"].to_numpy(), found["n"].to_numpy(), of)


def _label(model, penalty: float):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for part in sliced(batches):
            texts = Texts(part.column("text"))
            words = texts.words()
            scores = known.scores(words) if known.langs else np.zeros((len(words), 0))
            letters = script_sets(words) & ~1 != 0
            labels, sure, spans = [], [], []
            for a, b in pairwise(words.bounds.tolist()):
                if not letters[a:b].any() or not known.langs:
                    labels.append(UNKNOWN), sure.append(0.0), spans.append([])
                    continue
                path = best_path(scores[a:b], penalty)
                size = (words.end[a:b] - words.start[a:b]) * letters[a:b]
                share = np.bincount(path, size, len(known.langs))
                first = int(share.argmax())
                rival = scores[a:b][path == first].sum(0)
                odds = np.exp(np.clip(rival - rival[first], -50, 0)).sum()
                labels.append(known.langs[first]), sure.append(float(share[first] / share.sum() / odds))
                cuts = np.flatnonzero(np.diff(path, prepend=-1))
                sizes = np.diff(np.append(cuts, b - a))
                spans.append([{"lang": known.langs[path[c]], "first_word": int(c), "n_words": int(n)} for c, n in zip(cuts, sizes, strict=True)])
            columns = [part.column("doc_id"), pa.array(labels, pa.string()), pa.array(sure, pa.float64()), pa.array(spans, SPANS.field("spans").type)]
            yield pa.record_batch(columns, schema=SPANS)

    return task


def language_spans(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score`` and ``spans`` (``lang, first_word, n_words``) of every row of ``docs``.

    ``lang_pred`` is the language with most text and ``score`` the share of its
    text times its probability there. A text without a letter, or null, is
    ``und`` with score 0 and has no spans. Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return in_batches(rows, _label(held, penalty), SPANS)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table, learnt from four fifths of it."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_spans(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
