"""Fast exact tokenization inside Spark tasks.

Neither kind of tokenizer used here merges across the start of a white-space
run, so the ids of a text are those of its chunks, a chunk being a word with
the white space before it. A worker keeps the ids of chunks it has met in a
table of fixed size, found by 64-bit hash, and gives the tokenizers library
only new ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import regex

from pnlcube.llm.text import LOWER, Texts

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

SLOTS = 1 << 22
POOL_IDS = 1 << 24
PIECES = 300_000

# Characters of which neither normalisation nor the kind of white space is in doubt.
_PLAIN = re.compile("[\\n -~¡-ſ]*")
_SPECIAL = "<|"
_WITH_SPACES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WITHOUT_SPACES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class ChunkEncoder:
    """Token ids of texts, without added special tokens; special strings inside texts count as the library has it.

    ``keeps_spaces`` tells whether ids carry the space before a word (byte-level
    tokenizers) or white space is dropped and letters are lower-cased
    (tokenizers that mark word ends).
    """

    def __init__(self, path: str, keeps_spaces: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keeps_spaces = keeps_spaces
        self.split = (_WITH_SPACES if keeps_spaces else _WITHOUT_SPACES).findall
        self.characters = _byte_characters()
        self.pieces: dict[str, list[int]] = {}
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int32)
        self.length = np.zeros(SLOTS, np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            written = piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(self.characters)
            ids = [t.id for t in self.model.tokenize(written)]
            if len(self.pieces) >= PIECES:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def ids(self, text: str) -> list[int]:
        """The ids of one text or chunk."""
        if not _PLAIN.fullmatch(text) or _SPECIAL in text:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        pieces = self.split(text if self.keeps_spaces else text.lower())
        return [i for p in pieces for i in self._piece(p)]

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where chunks begin and end, and the bounds of each text's chunks; a text cut in doubt is one chunk."""
        words = texts.words()
        if not self.keeps_spaces:
            return words.start, words.end, words.bounds
        filled = np.flatnonzero(texts.sizes)
        ends = np.sort(np.concatenate([words.end, texts.bounds[1:][filled]]), kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]
        whole = self._doubtful(texts)
        if whole.any():
            text = np.searchsorted(texts.bounds, ends, "left") - 1
            ends = ends[~whole[text] | (ends == texts.bounds[text + 1])]
        starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[: len(ends)]
        return starts, ends, np.searchsorted(starts, texts.bounds)

    def _doubtful(self, texts: Texts) -> np.ndarray:
        """Texts in which wide white space stands before other white space, where the cut isn't certain."""
        out, d = np.zeros(len(texts), bool), texts.data
        if len(d) > 2:
            wide = np.zeros(len(d), bool)
            wide[1:] = (d[:-1] == 0xC2) & ((d[1:] == 0x85) | (d[1:] == 0xA0))
            lead = np.isin(d[:-2], [0xE1, 0xE2, 0xE3])
            if lead.any():
                at = np.flatnonzero(lead)
                at = at[np.isin(d[at].astype(np.int64) << 8 | d[at + 1], [0xE19A, 0xE280, 0xE281, 0xE380])]
                wide[at + 2] = True
            out[np.searchsorted(texts.bounds, np.flatnonzero(wide), "right") - 1] = True
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice as one array, and the bounds of each text's ids in it."""
        start, end, bounds = self.chunks(texts)
        h = texts.span_hashes(start, end, None if self.keeps_spaces else LOWER)
        slot = (h & np.uint64(SLOTS - 1)).astype(np.int64)
        at, length = self.at[slot].astype(np.int64), self.length[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != h)
        if len(missing):
            new, first, back = np.unique(h[missing], return_index=True, return_inverse=True)
            data = texts.data.tobytes()
            some = missing[first]
            ids = [self.ids(data[a:b].decode()) for a, b in zip(start[some].tolist(), end[some].tolist(), strict=True)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
            if self.used + len(flat) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.zeros(max(len(flat), len(self.pool)), np.uint32)])
            begins = self.used + np.cumsum(sizes) - sizes
            self.pool[self.used : self.used + len(flat)] = flat
            self.used += len(flat)
            at[missing], length[missing] = begins[back], sizes[back]
            to = slot[some]
            self.keys[to], self.at[to], self.length[to] = new, begins, sizes
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
        out = self.pool[np.repeat(at - total[:-1], length) + np.arange(total[-1])]
        cuts = total[bounds]
        if self.used > POOL_IDS:
            self._clear()
        return out, cuts


@lru_cache(maxsize=2)
def encoder(path: str, keeps_spaces: bool) -> ChunkEncoder:
    """One encoder for each worker process, kept from task to task."""
    return ChunkEncoder(path, keeps_spaces)
