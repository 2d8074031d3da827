"""Range asymmetric numeral coding of token ids with one shared, static frequency table.

Symbols are dealt to ``LANES`` interleaved coders that all write to one stream of 32-bit
words, so each step codes a whole row of symbols with numpy.  Checkpoints hold the lanes'
states and the place in the stream every ``SPAN`` steps; any span can be decoded by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE = 20  # bits of the frequencies' common denominator
LANES = 1024
SPAN = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Frequencies that add up to ``2 ** SCALE``, their running sums, and the symbol of each slot."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray


def shared_table(counts: np.ndarray) -> Table:
    """The table of a vocabulary with these counts; every symbol gets a slot at least."""
    total = 1 << SCALE
    if not 0 < len(counts) <= total // 2:
        raise ValueError(f"a vocabulary needs 1 to {total // 2} symbols")
    weight = counts.astype(float) + 1e-9
    frequency = 1 + np.floor(weight / weight.sum() * (total - len(counts))).astype(np.int64)
    frequency[np.argmax(frequency)] += total - frequency.sum()
    return table_of(frequency)


def table_of(frequency: np.ndarray) -> Table:
    """The table of stored frequencies."""
    start = np.concatenate(([0], np.cumsum(frequency)[:-1]))
    return Table(frequency.astype(np.uint64), start.astype(np.uint64),
                 np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


@dataclass(frozen=True)
class Block:
    """Coded symbols; ``states`` has the lanes' states before each span, ``places`` its first word."""

    count: int
    words: np.ndarray
    states: np.ndarray
    places: np.ndarray


def encode(symbols: np.ndarray, table: Table) -> Block:
    """Code symbols; the last row is padded with symbol 0."""
    steps = -(-len(symbols) // LANES)
    rows = np.zeros((steps, LANES), dtype=np.int64)
    rows.reshape(-1)[:len(symbols)] = symbols
    state = np.full(LANES, LOW)
    written: list[np.ndarray] = []
    states, places, total = [], [], 0
    for step in range(steps - 1, -1, -1):  # the decoder reads in the opposite order
        frequency, start = table.frequency[rows[step]], table.start[rows[step]]
        full = state >= frequency << np.uint64(63 - SCALE)
        if full.any():
            written.append(state[full].astype(np.uint32))
            total += len(written[-1])
            state = np.where(full, state >> WORD, state)
        turns, rest = np.divmod(state, frequency)
        state = (turns << np.uint64(SCALE)) + rest + start
        if step % SPAN == 0:
            states.append(state)
            places.append(total)
    words = np.concatenate(written[::-1]) if written else np.zeros(0, np.uint32)
    return Block(len(symbols), words, np.array(states[::-1], dtype=np.uint64).reshape(-1, LANES),
                 total - np.array(places[::-1], dtype=np.int64))


def decode_span(block: Block, table: Table, span: int) -> np.ndarray:
    """The symbols of one span."""
    first = span * SPAN
    steps = min(SPAN, -(-block.count // LANES) - first)
    out = np.empty((steps, LANES), dtype=np.uint32)
    state, at = block.states[span].copy(), int(block.places[span])
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(steps):
        slot = state & mask
        symbol = table.symbol[slot]
        out[step] = symbol
        state = table.frequency[symbol] * (state >> np.uint64(SCALE)) + slot - table.start[symbol]
        short = np.flatnonzero(state < LOW)
        if len(short):
            state[short] = (state[short] << WORD) | block.words[at:at + len(short)]
            at += len(short)
    return out.reshape(-1)[:block.count - first * LANES]


def decode(block: Block, table: Table) -> np.ndarray:
    """All symbols of a block."""
    return np.concatenate([np.zeros(0, np.uint32), *(decode_span(block, table, k) for k in range(len(block.states)))])
