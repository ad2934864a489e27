"""Range coding of token ids in blocks, driven by predictions of orders 0 to 2.

Every block of ids is coded on its own, so blocks can be read independently;
many blocks are coded side by side as the lanes of NumPy arrays.

Three predictors look at the ids already coded in the block: the id that last
followed the same two ids, the id that last followed the same one, and the
last id seen with each remainder.  A symbol says which predictor is right, or
else in which range the id lies; plain bits follow where more than one id is
left.  The probability of each symbol mixes its counts under the present
confidence of the predictors with its counts under all.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
_HASH2, _HASH1, _RECENT = 10, 9, 9
_CONTEXTS, _SCALE = 16, 12
#: Bits after each symbol (order 2, order 1, recent id, then ranges of ids) and the first id of each range.
_EXTRA = np.array([0, 0, _RECENT, 9, 11, 13, 16, 18], np.int32)
_FIRST = np.array([0, 0, 0, 0, 1 << 9, 2560, 10752, 76288], np.int32)
_SYMBOLS = len(_EXTRA)
LARGEST_ID = 76288 + (1 << 18) - 1
#: The range symbol of every 512 ids; all ranges begin at multiples of 512.
_RANGE = np.searchsorted(_FIRST[4:], np.arange(0, LARGEST_ID + 1, 512), "right") + 3
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_U = np.uint64


def _pick(mask: np.ndarray, yes, no) -> np.ndarray:
    """``np.where`` for whole numbers, without a branch for each value."""
    return no + (yes - no) * mask


class _Predictors:
    """What each lane has learnt from the ids coded so far."""

    def __init__(self, lanes: int):
        lane = np.arange(lanes)
        self.lane2, self.lane1, self.lane0, self.rows = lane << _HASH2, lane << _HASH1, lane << _RECENT, lane * _CONTEXTS
        self.after_two = np.zeros(lanes << _HASH2, np.int32)
        self.after_one = np.zeros(lanes << _HASH1, np.int32)
        self.recent = np.full(lanes << _RECENT, -1, np.int32)
        self.counts = np.zeros(lanes * _CONTEXTS * _SYMBOLS, np.int32)
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.steps = 0

    def _mix(self) -> None:
        counts = self.counts.reshape(-1, _CONTEXTS, _SYMBOLS)
        mixed = counts * 8 + counts.sum(1, keepdims=True, dtype=np.int32) + 1
        share = mixed * ((1 << _SCALE) - _SYMBOLS) // mixed.sum(2, keepdims=True, dtype=np.int32) + 1
        share[:, :, 2] += (1 << _SCALE) - share.sum(2, dtype=np.int32)
        self.upper = np.cumsum(share, 2, dtype=np.int32).reshape(-1, _SYMBOLS)
        self.share = share.reshape(-1)
        self.lower = self.upper.reshape(-1) - self.share

    def predict(self) -> None:
        """Look up the predictions for the next id; the symbol frequencies are mixed anew after 0, 16, 32, 64, ... ids."""
        if self.steps & self.steps - 1 == 0 and self.steps not in (1, 2, 4, 8):
            self._mix()
        self.steps += 1
        self.at_two = self.lane2 + ((self.last * 40503 + self.before * 30011 >> 3) & (1 << _HASH2) - 1)
        self.at_one = self.lane1 + (self.last & (1 << _HASH1) - 1)
        self.two, self.one = self.after_two.take(self.at_two), self.after_one.take(self.at_one)
        self.id_two, self.id_one = self.two >> 2, self.one >> 2
        self.row = self.rows + ((self.two & 3) << 2 | self.one & 3)

    def learn(self, ids: np.ndarray, hit_two: np.ndarray, hit_one: np.ndarray, cells: np.ndarray) -> None:
        """Take in the ids that came; a table entry is an id with two bits of confidence, the hits since it was set."""
        self.counts[cells] += 1
        fresh = ids << 2
        self.after_two[self.at_two] = _pick(hit_two, self.two + ((self.two & 3) < 3), fresh)
        self.after_one[self.at_one] = _pick(hit_one, self.one + ((self.one & 3) < 3), fresh)
        self.recent[self.lane0 + (ids & (1 << _RECENT) - 1)] = ids
        self.before, self.last = self.last, ids


def _renormalise(low: np.ndarray, width: np.ndarray, move) -> None:
    """Shift out 16 bits wherever the top is settled or the width too small; ``move`` gets those lanes."""
    lanes = np.flatnonzero(((low ^ (low + width)) < _TOP) | (width < _BOTTOM))
    while len(lanes):
        a, w = low[lanes], width[lanes]
        w = np.where((a ^ (a + w)) < _TOP, w, (_U(0) - a) & (_BOTTOM - _U(1)))
        move(lanes, a)
        low[lanes], width[lanes] = a, w = a << _U(16), w << _U(16)
        lanes = lanes[((a ^ (a + w)) < _TOP) | (w < _BOTTOM)]


def _lanes(ids: np.ndarray) -> tuple[np.ndarray, int]:
    length = min(BLOCK_IDS, max(1, len(ids)))
    lanes = -(-len(ids) // length)
    padded = np.zeros(lanes * length, np.int32)
    padded[: len(ids)] = ids
    return np.ascontiguousarray(padded.reshape(lanes, length).T), lanes


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Code ids in blocks: the bytes of all blocks, the size of each, and the crc32 of each block's ids."""
    if not len(ids):
        return b"", np.zeros(0, np.int64), np.zeros(0, np.int64)
    if ids.min() < 0 or ids.max() > LARGEST_ID:
        raise ValueError(f"token ids must lie between 0 and {LARGEST_ID}")
    columns, lanes = _lanes(ids)
    model = _Predictors(lanes)
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    units = np.zeros((lanes, 2 * len(columns) + 8), "<u2")
    flat, start = units.reshape(-1), np.arange(lanes) * units.shape[1]
    filled = start.copy()

    def put(at: np.ndarray, value: np.ndarray) -> None:
        flat[filled[at]] = value >> _U(48)
        filled[at] += 1

    for ids_now in columns:
        model.predict()
        slot = ids_now & (1 << _RECENT) - 1
        recent = model.recent.take(model.lane0 + slot) == ids_now
        hit_two, hit_one = model.id_two == ids_now, model.id_one == ids_now
        symbol = _pick(hit_two, 0, _pick(hit_one, 1, _pick(recent, 2, _RANGE.take(ids_now >> 9))))
        plain = _pick(symbol == 2, slot, ids_now - _FIRST.take(symbol)) * (symbol > 1)
        cells = model.row * _SYMBOLS + symbol
        part = width >> _U(_SCALE)
        low += part * model.lower.take(cells).astype(_U)
        width = part * model.share.take(cells).astype(_U) >> _EXTRA.take(symbol).astype(_U)
        low += width * plain.astype(_U)
        _renormalise(low, width, put)
        model.learn(ids_now, hit_two, hit_one, cells)
    for _ in range(4):
        put(np.arange(lanes), low)
        low <<= _U(16)
    sizes = 2 * (filled - start)
    used = np.arange(units.shape[1]) < (filled - start)[:, None]
    exact = ids.astype("<u4")
    checks = [zlib.crc32(exact[i : i + BLOCK_IDS]) for i in range(0, len(exact), BLOCK_IDS)]
    return units[used].tobytes(), sizes, np.array(checks, np.int64)


def decode(data: bytes, sizes: np.ndarray, checks: np.ndarray, count: int) -> np.ndarray:
    """The ids of blocks written by ``encode``; a block that fails its checksum raises an error."""
    if not count:
        return np.zeros(0, "<u4")
    units, lanes, length = np.frombuffer(data + bytes(16), "<u2"), len(sizes), min(BLOCK_IDS, count)
    at = np.concatenate([[0], np.cumsum(np.asarray(sizes) // 2)[:-1]]).astype(np.int64)
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _U(16) | units[at]
        at += 1
    model = _Predictors(lanes)
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)

    def take(lane: np.ndarray, _: np.ndarray) -> None:
        code[lane] = code[lane] << _U(16) | units[np.minimum(at[lane], len(units) - 1)]
        at[lane] += 1

    columns = np.empty((length, lanes), np.int32)
    for step in range(length):
        model.predict()
        part = width >> _U(_SCALE)
        value = np.minimum((code - low) // part, _U((1 << _SCALE) - 1)).astype(np.int32)
        passed = model.upper.take(model.row, 0) <= value[:, None]
        symbol = np.bitwise_count(passed.view(_U).reshape(-1)).astype(np.int64)
        cells = model.row * _SYMBOLS + symbol
        low += part * model.lower.take(cells).astype(_U)
        extra = _EXTRA.take(symbol)
        width = part * model.share.take(cells).astype(_U) >> extra.astype(_U)
        plain = np.minimum((code - low) // width, (1 << extra).astype(_U) - _U(1))
        low += width * plain
        _renormalise(low, width, take)
        plain = plain.astype(np.int32)
        ids_now = _pick(symbol == 2, model.recent.take(model.lane0 + (plain & (1 << _RECENT) - 1)), plain + _FIRST.take(symbol))
        ids_now = _pick(symbol == 0, model.id_two, _pick(symbol == 1, model.id_one, ids_now))
        columns[step] = ids_now
        model.learn(ids_now, model.id_two == ids_now, model.id_one == ids_now, cells)
    ids = np.ascontiguousarray(columns.T).reshape(-1)[:count].astype("<u4")
    for i, check in enumerate(checks):
        if zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]) != check:
            raise ValueError(f"block {i} fails its checksum")
    return ids
