"""Range coder for token ids with an adaptive mix of order-0 to order-2 predictions.

A block holds up to a few million ids, cut into equal lanes that are coded in step with one
another, one numpy operation for all lanes at a time. All lanes share the block's model:

* order 2: the id that followed the last two ids before (hashed table),
* order 1: the id that followed the last id before,
* order 0: how often each id has occurred.

The two predictions get the share of the code range that predictions of the same confidence
have earned so far, the order-0 counts divide the rest. Every block starts with a fresh
model and ends with a checksum, so it can be read, or found damaged, on its own.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TKC2"
HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, vocabulary, CRC-32 of ids
TOTAL_BITS = 24  # of the code range that one id's share is a whole number of
COUNT_BITS = 20  # of the order-0 counts' total
ORDER_2_BITS = 18
TOP = 3  # highest confidence of a prediction
#: What a table entry's confidence, 0 to 3, changes by: first after wrong, then after right guesses.
CONFIDENCE_STEP = np.array([0, -1, -1, -2, 1, 1, 1, 0], np.int32)
LOW_WORD = np.uint64(0xFFFFFFFF)
WORD = np.uint64(32)


class DamagedBlock(ValueError):
    """A block whose content does not match its checksum."""


class _Model:
    """What the coder knows after some steps; coding and decoding update it alike."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.size = vocabulary
        self.next1 = np.zeros(vocabulary, np.int32)  # id << 2 | confidence
        self.next2 = np.zeros(1 << ORDER_2_BITS, np.int32)
        self.counts = np.ones(vocabulary, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.hits = np.ones((2, (TOP + 1) ** 2))
        self.tries = np.full((TOP + 1) ** 2, 16.0)
        self.steps, self.due = 0, 1
        self._refresh()

    def predict(self) -> None:
        self.at2 = (self.before * 0x9E37 + self.last) & ((1 << ORDER_2_BITS) - 1)
        self.entry2, self.entry1 = self.next2.take(self.at2), self.next1.take(self.last)
        self.two, self.one = self.entry2 >> 2, self.entry1 >> 2
        self.c2, self.c1 = (self.entry2 & TOP).astype(np.int8), (self.entry1 & TOP).astype(np.int8)
        self.state = self.c2 << 2 | self.c1
        self.w2, self.w12 = self.share2.take(self.state), self.share12.take(self.state)

    def learn(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """Take in the ids that came, and which of the predictions named them."""
        hit2, hit1 = hit2.view(np.int8), hit1.view(np.int8)
        fresh = ids.astype(np.int32) << 2
        for table, at, entry, sure, hit in ((self.next2, self.at2, self.entry2, self.c2, hit2),
                                            (self.next1, self.last, self.entry1, self.c1, hit1)):
            case = hit << 2 | sure
            entry = entry + CONFIDENCE_STEP.take(case)
            np.copyto(entry, fresh, where=case == 0)  # a wrong guess without confidence gives way
            table[at] = entry
        self.seen.append((ids, self.state << 2 | hit2 << 1 | hit1))
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps == self.due:
            self.due += min(32, self.steps)
            self._refresh()

    def _refresh(self) -> None:
        """Count the steps since the last time, and set the shares from all counts."""
        if self.seen:
            ids, cases = (np.concatenate(x) for x in zip(*self.seen, strict=True))
            self.seen = []
            self.counts += 32 * np.bincount(ids, minlength=self.size)
            missed, only1, only2, both = np.bincount(cases, minlength=4 * len(self.tries)).reshape(-1, 4).T
            self.tries += missed + only1 + only2 + both
            self.hits += only2 + both, only1
        room = (1 << TOTAL_BITS) - (1 << (TOTAL_BITS - 3))  # an eighth is left to order 0 at least
        two, one = (room * (h / self.tries) for h in self.hits)
        self.share2 = two.astype(np.int64) + 1
        self.share12 = self.share2 + one.astype(np.int64) + 1
        ends = np.cumsum(self.counts)
        spare = (1 << COUNT_BITS) - self.size  # every id keeps a share of 1 besides
        self.cum = np.r_[0, ends * spare // ends[-1] + np.arange(1, self.size + 1)]
        self.owners = None

    def owner(self, place: np.ndarray) -> np.ndarray:
        """The ids whose order-0 shares hold these places."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.size, dtype=np.int32), np.diff(self.cum))
        return self.owners.take(place)


def _renormalise(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose range is below 32 bits, and the word each of them sends; both are updated."""
    lanes = np.flatnonzero(span < np.uint64(1 << 32))
    a, s = low[lanes], span[lanes]
    head = a >> WORD
    rest = a & LOW_WORD
    across = (a + (s - np.uint64(1))) >> WORD != head  # keep the part before the carry
    s = np.where(across, np.uint64(1 << 32) - rest, s)
    low[lanes], span[lanes] = rest << WORD, s << WORD
    return lanes, head


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block for ids from 0 to under 2**19."""
    n = len(ids)
    size = int(ids.max()) + 1 if n else 1
    if size > 1 << (COUNT_BITS - 1):
        raise ValueError("ids must be below 2**19")
    lanes = max(1, min(4096, n // 256))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    model, sent = _Model(size, lanes), []
    for row in grid:
        model.predict()
        rest = (1 << TOTAL_BITS) - model.w12
        start = model.w12 + (model.cum.take(row) * rest >> COUNT_BITS)
        stop = model.w12 + (model.cum[1:].take(row) * rest >> COUNT_BITS)
        hit2, hit1 = row == model.two, row == model.one
        for hit, first, last in ((hit1, model.w2, model.w12), (hit2, 0, model.w2)):  # order 2 comes first
            np.copyto(start, first, where=hit)
            np.copyto(stop, last, where=hit)
        unit = span >> np.uint64(TOTAL_BITS)
        low += unit * start.view(np.uint64)
        span = unit * (stop - start).view(np.uint64)
        sent.append(_renormalise(low, span))
        model.learn(row, hit2, hit1)
    everyone = np.arange(lanes)
    sent += [(everyone, low >> WORD), (everyone, low & LOW_WORD)]
    lane = np.concatenate([x[0] for x in sent])
    words = np.concatenate([x[1] for x in sent]).astype("<u4")[np.argsort(lane, kind="stable")]
    lengths = np.bincount(lane, minlength=lanes).astype("<u4")
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return HEADER.pack(MAGIC, n, lanes, size, check) + lengths.tobytes() + words.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block as 32-bit integers; DamagedBlock if they can't be restored."""
    try:
        magic, n, lanes, size, check = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise DamagedBlock("not a token block")
        lengths = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
        words = np.frombuffer(data, "<u4", offset=HEADER.size + 4 * lanes).astype(np.uint64)
        out = _decode(n, lanes, size, lengths, words)
    except (IndexError, ValueError, struct.error, ZeroDivisionError) as e:
        raise DamagedBlock(str(e)) from e
    if zlib.crc32(out.tobytes()) != check:
        raise DamagedBlock("checksum differs")
    return out


def _decode(n: int, lanes: int, size: int, lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    steps = -(-n // lanes)
    at = np.r_[0, np.cumsum(lengths)[:-1]]
    code = words[at] << WORD | words[at + 1]
    at = at + 2
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    model, grid = _Model(size, lanes), np.zeros((steps, lanes), np.int64)
    for k in range(steps):
        model.predict()
        rest = (1 << TOTAL_BITS) - model.w12
        unit = span >> np.uint64(TOTAL_BITS)
        value = np.minimum((code - low) // unit, np.uint64((1 << TOTAL_BITS) - 1)).astype(np.int64)
        in2, missed = value < model.w2, value >= model.w12
        row = np.where(in2, model.two, model.one).astype(np.int64)
        start, stop = np.where(in2, 0, model.w2), np.where(in2, model.w2, model.w12)
        miss = np.flatnonzero(missed)
        r, base = rest[miss], model.w12[miss]
        found = model.owner((((value[miss] - base + 1) << COUNT_BITS) - 1) // r)
        row[miss] = found
        start[miss] = base + (model.cum.take(found) * r >> COUNT_BITS)
        stop[miss] = base + (model.cum[1:].take(found) * r >> COUNT_BITS)
        low += unit * start.view(np.uint64)
        span = unit * (stop - start).view(np.uint64)
        moved, _ = _renormalise(low, span)
        code[moved] = code[moved] << WORD | words[np.minimum(at[moved], len(words) - 1)]
        at[moved] += 1
        grid[k] = row
        model.learn(row, row == model.two, row == model.one)
    return grid.T.reshape(-1)[:n].astype("<u4")
