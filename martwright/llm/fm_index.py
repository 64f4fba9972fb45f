"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized phrase search."""

import numpy as np

from martwright.llm.batches import offsets

# Every Nth text position is stored; the others are located by LF-mapping back to a stored one.
SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & _bit_mask(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & (_bit_mask(positions) - 1)
        )


class WaveletTree:
    """Answers symbol rank queries using one bit vector rank query per bit of the symbol.

    All nodes of a level share one bit vector, left children first (Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((shift, RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, right])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, zeros in self._levels:
            is_right = bits[positions]
            ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, zeros + ones, positions - ones)
        return symbols

    def rank(self, symbols: np.ndarray, *positions: np.ndarray) -> np.ndarray:
        """For each array of positions, count the occurrences of each symbol before its position."""
        indices = np.stack([np.zeros(len(symbols), np.int64), *positions])
        for shift, bits, zeros in self._levels:
            ones = bits.rank(indices)
            indices = np.where(symbols & (1 << shift), zeros + ones, indices - ones)
        return indices[1:] - indices[0]


class FmIndex:
    """An FM-index over symbols below ``alphabet_size``, terminated by a unique 0 sentinel."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._preceding = WaveletTree(symbols[suffix_array - 1], alphabet_size)
        self._first_row = offsets(np.bincount(symbols, minlength=alphabet_size))
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count of each ``symbols[end - length:end]``."""
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._first_row[-1])
        active = np.arange(len(ends))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (num_matched < lengths[active]) & (low[active] < high[active])
            ]
            symbol = symbols[ends[active] - num_matched - 1]
            ranks = self._preceding.rank(symbol, low[active], high[active])
            low[active], high[active] = self._first_row[symbol] + ranks
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix in the original sequence."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            if not len(rows):
                break
            symbol = self._preceding[rows]
            rows = self._first_row[symbol] + self._preceding.rank(symbol, rows)[0]
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that remain tied."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for start in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[start : start + size]
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    suffixes = tied
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
