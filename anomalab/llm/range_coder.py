"""An adaptive range coder for token ids, working on many blocks side by side.

Each block of ids is coded on its own.  Three predictors share the probability of the next
id: the id that last followed the two ids before it, the one that last followed the id
before it, and the frequencies of all ids in the segment.  How much each predictor gets
follows how often it was right in the block so far.  numpy handles one id of every block
per step.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
SLOT_BITS = 11
COUNT_BITS = 20
MIX_BITS = 12
RATE = 5
_ONE = 1 << MIX_BITS
_U = np.uint64
_TOP, _BOTTOM, _WORD = _U(1 << 48), _U(1 << 32), _U(16)
_HASH_SHIFTS = np.array([[3], [4]])
#: Change of a slot's confidence after a miss at 0 to 3 (at 0 the slot is refilled), then after a hit.
_SURER = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)
_CHANCE = np.arange(_ONE)
#: The next value of every chance after a miss, then after a hit.
_NEXT_CHANCE = np.concatenate([_CHANCE + (aim - _CHANCE >> RATE) for aim in (0, _ONE)]).clip(32, _ONE - 32)


class _Predictors:
    """What every block has seen so far: one slot per context with an id and a confidence from
    0 to 3, and the adaptive chance that a slot of each confidence is right.

    Arrays have a row for each order, 2 and then 1, so that one numpy call serves both.
    """

    def __init__(self, blocks: int):
        rows = np.arange(2 * blocks).reshape(2, blocks)
        self.first_slot, self.first_chance = rows << SLOT_BITS, rows * 4
        self.slots = np.zeros(2 * blocks << SLOT_BITS, np.int32)
        self.chances = np.full(2 * blocks * 4, _ONE // 8, np.int64)
        self.last = self.before = np.zeros(blocks, np.int64)

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The predicted ids of both orders, and the shares of the probability of each."""
        contexts = np.empty(self.first_slot.shape, np.int64)
        np.multiply(self.last, 40503, out=contexts[1])
        np.add(contexts[1], self.before * 30011, out=contexts[0])
        self.at = (contexts >> _HASH_SHIFTS & (1 << SLOT_BITS) - 1) + self.first_slot
        self.held = self.slots[self.at]
        self.sure = self.held & 3
        self.of_chance = self.first_chance + self.sure
        self.chance = self.chances[self.of_chance]
        two, one = self.chance
        return self.held >> 2, two, np.maximum((_ONE - two) * one >> MIX_BITS, 1)

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        outcome = self.sure + (hits << 2)
        self.slots[self.at] = np.where(outcome == 0, ids << 2, self.held + _SURER[outcome])
        self.chances[self.of_chance] = _NEXT_CHANCE[self.chance + (hits << MIX_BITS)]
        self.before, self.last = self.last, ids


def _shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**COUNT_BITS, none below one."""
    total = 1 << COUNT_BITS
    shares = np.maximum(counts * (total - len(counts)) // counts.sum(), 0) + 1
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


def encode(ids: np.ndarray) -> tuple[bytes, bytes, list[int], list[int]]:
    """Code ids below 2**20; an empty array has no blocks.  Returns the table of frequencies,
    the coded blocks end to end, and each block's size in bytes and CRC-32 of its ids."""
    if not len(ids):
        return b"", b"", [], []
    ids = ids.astype(np.int64)
    symbols, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
    table = zlib.compress(np.concatenate([np.diff(symbols, prepend=0), counts]).astype("<u4").tobytes())
    shares = _shares(counts)
    below = np.cumsum(shares) - shares
    blocks = -(-len(ids) // BLOCK)
    fill = np.zeros(blocks * BLOCK - len(ids), np.int64)
    columns = np.concatenate([ids, fill + symbols[0]]).reshape(blocks, BLOCK).T.copy()
    ranks = np.concatenate([ranks, fill]).reshape(blocks, BLOCK).T
    low, width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    words, ends = np.zeros((blocks, 3 * BLOCK + 8), "<u2"), np.zeros(blocks, np.int64)
    known = _Predictors(blocks)
    for now, rank in zip(columns, ranks):
        guesses, two, one = known.guess()
        hits = guesses == now
        hit_two, hit_one = hits
        rest = _ONE - two - one
        start = np.where(hit_two, 0, np.where(hit_one, two << COUNT_BITS, (two + one << COUNT_BITS) + below[rank] * rest))
        size = np.where(hit_two, two << COUNT_BITS, np.where(hit_one, one << COUNT_BITS, shares[rank] * rest))
        unit = width >> _U(COUNT_BITS + MIX_BITS)
        low += unit * start.astype(_U)
        width = unit * size.astype(_U)
        known.learn(now, hits)
        while True:
            settled = (low ^ (low + width)) < _TOP
            at = (settled | (width < _BOTTOM)).nonzero()[0]
            if not len(at):
                break
            left = low[at]
            words[at, ends[at]] = left >> _U(48)
            ends[at] += 1
            width[at] = np.where(settled[at], width[at], (~left + _U(1)) & (_BOTTOM - _U(1))) << _WORD
            low[at] = left << _WORD
    for _ in range(4):
        words[np.arange(blocks), ends] = low >> _U(48)
        ends, low = ends + 1, low << _WORD
    coded = b"".join(row[:end].tobytes() for row, end in zip(words, ends))
    sums = [zlib.crc32(ids[k : k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK)]
    return table, coded, (2 * ends).tolist(), sums


def decode(table: bytes, coded: bytes, sizes: list[int], sums: list[int], count: int) -> np.ndarray:
    """The ids that ``encode`` was given; raises ValueError where a block does not match its sum."""
    if not count:
        return np.zeros(0, np.uint32)
    symbols, counts = np.frombuffer(zlib.decompress(table), "<u4").astype(np.int64).reshape(2, -1)
    symbols, shares = np.cumsum(symbols), _shares(counts)
    below = np.cumsum(shares) - shares
    rank_at = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    blocks = len(sizes)
    data = np.concatenate([np.frombuffer(coded, "<u2"), np.zeros(8, "<u2")]).astype(_U)
    at_word = np.cumsum([0, *sizes[:-1]]) // 2
    code = np.zeros(blocks, _U)
    for _ in range(4):
        code, at_word = code << _WORD | data[at_word], at_word + 1
    low, width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    out = np.empty((BLOCK, blocks), np.uint32)
    known = _Predictors(blocks)
    for row in out:
        guesses, two, one = known.guess()
        second, first = guesses
        rest = _ONE - two - one
        unit = width >> _U(COUNT_BITS + MIX_BITS)
        value = np.minimum((code - low) // unit, _BOTTOM - _U(1)).astype(np.int64)
        is_two = value < two << COUNT_BITS
        is_one = ~is_two & (value < two + one << COUNT_BITS)
        missed = ~(is_two | is_one)
        rank = rank_at[np.where(missed, (value - (two + one << COUNT_BITS)) // rest, 0)]
        now = np.where(is_two, second, np.where(is_one, first, symbols[rank]))
        start = np.where(is_two, 0, np.where(is_one, two << COUNT_BITS, (two + one << COUNT_BITS) + below[rank] * rest))
        size = np.where(is_two, two << COUNT_BITS, np.where(is_one, one << COUNT_BITS, shares[rank] * rest))
        low += unit * start.astype(_U)
        width = unit * size.astype(_U)
        row[:] = now
        known.learn(now, guesses == now)
        while True:
            settled = (low ^ (low + width)) < _TOP
            at = (settled | (width < _BOTTOM)).nonzero()[0]
            if not len(at):
                break
            left = low[at]
            width[at] = np.where(settled[at], width[at], (~left + _U(1)) & (_BOTTOM - _U(1))) << _WORD
            low[at] = left << _WORD
            code[at] = code[at] << _WORD | data[at_word[at]]
            at_word[at] = np.minimum(at_word[at] + 1, len(data) - 1)  # damaged blocks may ask for more
    ids = out.T.ravel()[:count]
    for block, expected in enumerate(sums):
        if zlib.crc32(ids[block * BLOCK : (block + 1) * BLOCK].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {block} is damaged: its ids do not match their checksum")
    return ids
