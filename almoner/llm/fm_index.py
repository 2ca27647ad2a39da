"""Compressed FM-index over the passages of one shard, with vectorised batch search."""

import numpy as np

from almoner.llm.arrays import Ragged, lengths_to_offsets, starts_run

_QUERIES_PER_STEP = 32_768


class RankBitVector:
    """Bit vector that answers rank queries using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._counts = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._counts[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._counts.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )


class WaveletTree:
    """Wavelet tree over fixed-width integers, stored as one bit vector per level.

    Uses the pointerless layout of Claude et al., "The wavelet matrix", 2015, in which all left children of a level
    precede its right children. Levels split on the least significant bit first, so the leaves are sorted by value.
    """

    def __init__(self, values: np.ndarray, width: int):
        self._levels = []
        for level in range(width):
            is_right = (values >> level & 1).astype(bool)
            self._levels.append(RankBitVector(is_right))
            values = np.concatenate(
                [values.compress(~is_right), values.compress(is_right)]
            )

    def sorted_places(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller values plus the equal values before each position."""
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (values >> level & 1) * (bits.zeros + ones - zeros)
        return positions


class CompressedSequence:
    """Sequence of positive symbols partitioned by bit width.

    One wavelet tree stores the widths, and one tree per width stores the remaining bits. If frequent symbols have
    small values, the space per symbol is within a few bits of the entropy (Barbay et al., "Alphabet partitioning for
    compressed rank/select and applications", 2010).
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        widths = _floor_log2(symbols)
        num_widths = largest.bit_length()
        self._widths = WaveletTree(widths, (num_widths - 1).bit_length())
        self._trees = [
            WaveletTree(symbols.compress(widths == width), width)
            for width in range(num_widths)
        ]
        self._starts = lengths_to_offsets(np.bincount(widths, minlength=num_widths))

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping, as in ``WaveletTree.sorted_places``. ``positions`` has one column per symbol."""
        widths = _floor_log2(symbols)
        positions = self._widths.sorted_places(widths, positions)
        for tree, start, idx in zip(
            self._trees, self._starts, Ragged.places_by_code(widths), strict=False
        ):
            if len(idx):
                positions[:, idx] = start + tree.sorted_places(
                    symbols[idx], positions.take(idx, axis=1) - start
                )
        return positions


class FMIndex:
    """Index for finding matches of up to ``depth`` tokens in passages of small non-negative token ids.

    ``holders`` gives the source id of each passage. The passages and their suffix array are not retained. The index
    stores only the compressed Burrows-Wheeler transform, the longest common prefix (LCP) array, and the minimum source
    id of each distinct n-gram of length ``depth``.
    """

    def __init__(self, passages: Ragged, holders: np.ndarray, depth: int):
        # Symbol 1 terminates a passage. Tokens follow by descending frequency, then one symbol for unknown tokens.
        by_frequency = np.argsort(-np.append(np.bincount(passages.values), -1))
        self._symbols = np.argsort(by_frequency).astype(np.int32) + 2
        text = np.insert(self._symbols.take(passages.values), passages.offsets[1:], 1)
        suffixes, lcp = _build_suffix_and_lcp_arrays(text, depth + 1)
        self._depth, self._size = depth, len(text)
        self._transform = CompressedSequence(text[suffixes - 1], int(self._symbols[-1]))
        self._common = np.concatenate([[0], np.minimum(lcp, depth), [0]]).astype(
            np.min_scalar_type(depth)
        )
        self._runs: dict[int, tuple[RankBitVector, np.ndarray]] = {}

        run_starts = np.flatnonzero(self._common < depth)[:-1]
        remaining_tokens = -Ragged.ranges(
            -passages.lengths, passages.lengths + 1
        ).values
        is_full_ngram = remaining_tokens[suffixes[run_starts]] >= depth
        self._whole_runs = RankBitVector(is_full_ngram)
        suffix_source_ids = np.repeat(holders, passages.lengths + 1)[suffixes]
        self._first_holders = np.minimum.reduceat(suffix_source_ids, run_starts)[
            is_full_ngram
        ]

    def matching_statistics(self, queries: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, capped at ``depth``.

        The second array holds the minimum source id for each match of length ``depth``.
        """
        symbols = self._symbols.take(queries.values, mode="clip")
        lengths = np.zeros(len(symbols), self._common.dtype)
        source_ids = np.zeros(len(symbols), np.int64)
        query_lengths = queries.lengths
        longest_first = np.argsort(-query_lengths)
        for batch_start in range(0, len(query_lengths), _QUERIES_PER_STEP):
            batch = longest_first[batch_start : batch_start + _QUERIES_PER_STEP]
            ends = queries.offsets[batch + 1]
            batch_lengths = query_lengths[batch]
            ranges = self._everything(len(batch))
            match_lens = np.zeros(len(batch), np.int64)
            for step in range(1, batch_lengths[0] + 1):
                num_active = np.count_nonzero(batch_lengths >= step)
                positions = ends[:num_active] - step
                ranges, match_lens = self._extend_left(
                    ranges[:, :num_active], match_lens[:num_active], symbols[positions]
                )
                lengths[positions], is_full = match_lens, match_lens == self._depth
                run_idx = self._runs_of(self._depth)[0].ones_before(ranges[0, is_full])
                source_ids[positions[is_full]] = self._first_holders[
                    self._whole_runs.ones_before(run_idx.astype(np.int64))
                ]
        return lengths, source_ids

    def _extend_left(
        self, ranges: np.ndarray, match_lens: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step. On a mismatch, truncate the match from the right and retry."""
        new_ranges = self._transform.sorted_places(symbols, ranges)
        while len(
            mismatched := np.flatnonzero(
                (new_ranges[0] == new_ranges[1]) & (match_lens > 0)
            )
        ):
            match_lens[mismatched] = self._common[ranges[:, mismatched]].max(axis=0)
            for length in np.unique(match_lens[mismatched]).tolist():
                same_length = mismatched[match_lens[mismatched] == length]
                ranges[:, same_length] = self._widened(ranges[0, same_length], length)
            new_ranges[:, mismatched] = self._transform.sorted_places(
                symbols[mismatched], ranges[:, mismatched]
            )

        match_lens = np.where(new_ranges[0] == new_ranges[1], 0, match_lens + 1)
        for length, mask in (
            (0, match_lens == 0),
            (self._depth, match_lens > self._depth),
        ):
            new_ranges[:, mask] = self._widened(new_ranges[0, mask], length)
        return new_ranges, np.minimum(match_lens, self._depth)

    def _widened(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return the range of suffixes that share their first ``length`` symbols with each suffix at ``rows``."""
        if length == 0:
            return self._everything(len(rows))
        boundaries, starts = self._runs_of(length)
        next_run = boundaries.ones_before(rows + 1)
        return np.stack([starts[next_run - 1], starts[next_run]])

    def _runs_of(self, length: int) -> tuple[RankBitVector, np.ndarray]:
        if length not in self._runs:
            boundaries = self._common < length
            self._runs[length] = RankBitVector(boundaries), np.flatnonzero(
                boundaries
            ).astype(np.int32)
        return self._runs[length]

    def _everything(self, count: int) -> np.ndarray:
        return np.repeat([[0], [self._size]], count, axis=1)


def _floor_log2(symbols: np.ndarray) -> np.ndarray:
    return (np.frexp(symbols)[1] - 1).astype(np.uint8)


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted on at least the first ``depth`` symbols, and its LCP array.

    Uses prefix doubling: each pass ranks twice as many symbols as the previous one. The LCP of each suffix and its
    successor is then computed bit by bit from the ranks of all passes.
    """
    size = len(text)
    padding = np.zeros(4 * depth, np.int32)
    ranks = [np.concatenate([text, padding])]
    while (prefix_length := 1 << len(ranks) - 1) < depth:
        pairs = (
            ranks[-1][:size].astype(np.int64) << 32
            | ranks[-1][prefix_length : size + prefix_length]
        )
        suffixes = np.argsort(pairs)
        ranks.append(np.zeros_like(ranks[-1]))
        ranks[-1][suffixes] = np.cumsum(starts_run(pairs[suffixes]), dtype=np.int32)

    lcp = np.zeros(size - 1, np.int32)
    while ranks:
        rank = ranks.pop()
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * np.int32(
            1 << len(ranks)
        )
    return suffixes, lcp
