"""Adaptive range coding of token ids, many blocks at a time.

Each block starts with an empty model. Order-2 and order-1 contexts each
propose the id that last followed them; adaptive weights say how far to trust
each proposal. What they leave is the order-0 share, split over size classes of
ids by their counts so far and evenly inside a class. The mixed prediction
narrows the coder's interval, one step per id.

Blocks don't depend on each other, so a group of blocks advances in step: every
NumPy operation handles one id of each block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
CONTEXT_BITS = 10
CLASSES = 33
TOTAL_BITS = 26
CLASS_BITS = 12
LEAST_CLASS = 16
REFRESH = 32

U = np.uint64
_CLASS_OF = np.zeros(1 << 16, np.int64)
for _bit in range(16):
    _CLASS_OF[1 << _bit :] = _bit + 1


class _Model:
    """Predictions for ``lanes`` blocks that are coded in step."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.after = [np.full(lanes << CONTEXT_BITS, -1, np.int32) for _ in range(2)]
        self.trust = [np.full(lanes, 1 << 14, np.int64) for _ in range(2)]
        self.slots = [self.lane << CONTEXT_BITS] * 2
        self.last = np.zeros(lanes, np.int64)
        self.counts = np.zeros((lanes, 17), np.int32)
        self.steps = 0
        self._classes()

    def _classes(self) -> None:
        free = (1 << CLASS_BITS) - 17 * LEAST_CLASS
        n = self.counts + 1
        share = n * free // n.sum(1, keepdims=True) + LEAST_CLASS
        self.cum = np.zeros((len(n), 18), np.int64)
        np.cumsum(share, 1, out=self.cum[:, 1:])
        self.flat = self.cum.ravel()

    def predict(self) -> None:
        """Proposed ids and the weights ``f2`` and ``f1`` of the order-2 and order-1 contexts, out of 2**26."""
        self.two, self.one = self.after[0][self.slots[0]], self.after[1][self.slots[1]]
        self.f2 = np.where(self.two >= 0, self.trust[0] << (TOTAL_BITS - 17), 0)
        self.f1 = np.where((self.one >= 0) & (self.one != self.two), self.trust[1] << (TOTAL_BITS - 18), 0)
        self.rest = (1 << TOTAL_BITS) - self.f2 - self.f1

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and width of the interval of each lane's id."""
        kind = _CLASS_OF[ids]
        at = self.lane * 18 + kind
        low, high = self.flat[at], self.flat[at + 1]
        shift = np.maximum(kind - 1, 0)
        width = ((high - low) * (self.rest >> CLASS_BITS)) >> shift
        begin = self.f2 + self.f1 + low * (self.rest >> CLASS_BITS) + (ids - (1 << shift) * (kind > 0)) * width
        hit2, hit1 = ids == self.two, (ids == self.one) & (self.f1 > 0)
        begin = np.where(hit2, 0, np.where(hit1, self.f2, begin))
        return begin, np.where(hit2, self.f2, np.where(hit1, self.f1, width))

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``target``."""
        unit = self.rest >> CLASS_BITS
        inner = np.maximum(target - self.f2 - self.f1, 0)
        kind = np.minimum((self.cum[:, 1:] <= (inner // unit)[:, None]).sum(1), 16)
        at = self.lane * 18 + kind
        low, high = self.flat[at], self.flat[at + 1]
        shift = np.maximum(kind - 1, 0)
        width = ((high - low) * unit) >> shift
        ids = np.minimum((inner - low * unit) // width, (1 << shift) - 1) + (1 << shift) * (kind > 0)
        return np.where(target < self.f2, self.two, np.where(target < self.f2 + self.f1, self.one, ids))

    def update(self, ids: np.ndarray) -> None:
        for k, guess in enumerate((self.two, self.one)):
            t = self.trust[k]
            t += np.where(guess == ids, (1 << 16) - 512 - t, 256 - t) >> 4
            self.after[k][self.slots[k]] = ids
        mask = (1 << CONTEXT_BITS) - 1
        base = self.lane << CONTEXT_BITS
        self.slots = [base + ((ids * 40503 + self.last * 30011 >> 3) & mask), base + (ids & mask)]
        self.last = ids
        self.counts[self.lane, _CLASS_OF[ids]] += 8
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps in (4, 12):
            self._classes()


def encode_blocks(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Code each row of ``ids`` (below 2**16; row i has ``sizes[i]`` of them, then zeros) as a block."""
    lanes, steps = len(ids), int(sizes.max())
    model = _Model(lanes)
    low, span = np.zeros(lanes, U), np.full(lanes, (1 << 63) - 1, U)
    digits, put = np.zeros((lanes, steps + 3), np.int64), np.ones(lanes, np.int64)
    columns = np.ascontiguousarray(ids[:, :steps].T.astype(np.int64))
    for now in columns:
        model.predict()
        begin, width = model.interval(now)
        unit = span >> U(TOTAL_BITS)
        low += unit * begin.astype(U)
        span = unit * width.astype(U)
        full = np.flatnonzero(span < U(1 << 31))
        if len(full):
            x = low[full]
            digits[full, put[full]] = (x >> U(31)).astype(np.int64)
            put[full] += 1
            low[full] = (x & U((1 << 31) - 1)) << U(32)
            span[full] <<= U(32)
        model.update(now)
    for _ in range(2):
        digits[model.lane, put] = (low >> U(31)).astype(np.int64)
        put += 1
        low = (low & U((1 << 31) - 1)) << U(32)
    while (over := digits >> 32).any():  # a sum that outgrew its digit adds to the one before
        digits &= (1 << 32) - 1
        digits[:, :-1] += over[:, 1:]
    out = digits.astype("<u4")
    return [out[i, :n].tobytes() for i, n in enumerate(put.tolist())]


def decode_blocks(blocks: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks that ``encode_blocks`` made, a row for each."""
    lanes, steps = len(blocks), int(sizes.max())
    digits = np.zeros((lanes, max(map(len, blocks)) // 4 + 2), U)
    for i, b in enumerate(blocks):
        digits[i, : len(b) // 4] = np.frombuffer(b, "<u4")
    model = _Model(lanes)
    span, take = np.full(lanes, (1 << 63) - 1, U), np.full(lanes, 3, np.int64)
    # The first digit only takes a carry; the window holds 63 bits, so half a bit pattern of the third waits.
    code = digits[:, 0] << U(63) | digits[:, 1] << U(31) | digits[:, 2] >> U(1)
    spare = digits[:, 2] & U(1)
    out = np.zeros((steps, lanes), np.int64)
    last = digits.shape[1] - 1
    for i in range(steps):
        model.predict()
        unit = span >> U(TOTAL_BITS)
        target = np.minimum(code // unit, U((1 << TOTAL_BITS) - 1)).astype(np.int64)
        now = model.find(target).astype(np.int64)
        begin, width = model.interval(now)
        code -= unit * begin.astype(U)
        span = unit * width.astype(U)
        full = np.flatnonzero(span < U(1 << 31))
        if len(full):
            new = digits[full, np.minimum(take[full], last)]
            code[full] = code[full] << U(32) | spare[full] << U(31) | new >> U(1)
            spare[full] = new & U(1)
            take[full] += 1
            span[full] <<= U(32)
        model.update(now)
        out[i] = now
    return out.T


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())
