"""A byte-level model that mixes the bit predictions of several contexts (based on Mahoney's "Adaptive weighing of
context models for lossless data compression", 2005).

Each context counts the zeros and ones that follow it. The log odds of those counts are combined in a weighted sum,
with the weight set selected by a gate, and an adaptive probability map (APM) refines the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.arrays import Ragged, mix64, lengths_to_offsets, starts_run, utf8_bytes

# Context orders: the number of preceding bytes in each context.
ORDERS = (0, 1, 2, 3, 4)

# This byte never occurs in UTF-8. It marks the end of a text and pads the context of its first bytes.
_BOUNDARY = 0xFF
_PRIOR = np.float32(0.1)
_EVIDENCE_LEVELS = 6
_GATES = 8 * _EVIDENCE_LEVELS**2
_MAX_LOG_ODDS = 12
_MAP_STEPS = 2 * _MAX_LOG_ODDS + 1
_EVENTS_PER_STEP = 1024
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Events:
    """Dictionary-encoded (longest context, byte) pairs: the distinct ``keys`` and the key index at each position.

    Identical pairs get identical predictions, and prose has about 20 times fewer distinct pairs than bytes.
    """

    keys: np.ndarray
    places: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Events":
        data = utf8_bytes(pc.ascii_lower(texts))
        max_order = max(ORDERS)
        pad_positions = np.concatenate(
            [np.repeat(data.offsets[:-1], max_order), np.full(8, len(data.values))]
        )
        padded = np.insert(data.values, pad_positions, _BOUNDARY)
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = data.offsets[:-1] + max_order * np.arange(len(texts))
        ends = starts + data.lengths + 1
        keys = np.concatenate(
            [windows[start:end] for start, end in zip(starts, ends, strict=True)]
        )
        keys &= np.uint64((1 << 8 * (max_order + 1)) - 1)
        encoded = pa.array(keys).dictionary_encode()
        offsets = data.offsets + np.arange(len(data.offsets))
        return cls(
            encoded.dictionary.to_numpy(), Ragged(encoded.indices.to_numpy(), offsets)
        )

    @property
    def occurrences(self) -> np.ndarray:
        return np.bincount(self.places.values)

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-event ``values`` over all positions in each text."""
        return self.places.holding(values.take(self.places.values)).sums(np.float64)


@dataclass(frozen=True)
class Tally:
    """Exact counts of the (context, byte) pairs for one context ``order``.

    ``pairs`` is sorted ascending and ``before`` holds the exclusive prefix sums of their counts. Bytes that share a
    bit prefix are contiguous, so the count of a bit is the difference of two prefix sums.
    """

    order: int
    pairs: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, order: int, keys: np.ndarray, occurrences: np.ndarray) -> "Tally":
        pairs = _context_byte_keys(keys, order)
        sort_idx = np.argsort(pairs)
        run_starts = np.flatnonzero(starts_run(pairs[sort_idx]))
        return cls(
            order,
            pairs[sort_idx[run_starts]],
            lengths_to_offsets(occurrences[sort_idx])[
                np.append(run_starts, len(pairs))
            ],
        )

    def bit_counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count how often the observed and opposite bits follow the context and bit prefix, per bit and event."""
        suffix_bits = np.arange(8, -1, -1)
        lower_bounds = (
            _context_byte_keys(keys, self.order)[:, None] >> suffix_bits << suffix_bits
        )
        # Each event's bounds are in ascending order, which keeps the binary search local to one part of the table.
        bounds = np.hstack([lower_bounds, (lower_bounds + (1 << suffix_bits))[:, ::-1]])
        starts, ends = np.split(self.before[np.searchsorted(self.pairs, bounds)].T, 2)
        prefix_counts = ends[::-1] - starts
        return prefix_counts[1:], prefix_counts[:-1] - prefix_counts[1:]


def count_contexts(
    keys: np.ndarray, occurrences: np.ndarray, orders: Sequence[int] = ORDERS
) -> list[Tally]:
    """Build one ``Tally`` per context order from event keys and their occurrence counts."""
    return [Tally.of(order, keys, occurrences) for order in orders]


@dataclass
class Mixer:
    """Model parameters: gated context ``weights``, and APM ``corrections`` indexed by bit prefix and mixed log odds."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        weights = np.arange(1, len(ORDERS) + 1, dtype=np.float32) ** 2
        return cls(
            np.repeat(weights[:, None] / weights.sum(), _GATES, axis=1),
            np.zeros(256 * _MAP_STEPS, np.float32),
        )

    @classmethod
    def from_vector(cls, values: np.ndarray) -> "Mixer":
        weights, corrections = np.split(
            values.astype(np.float32), [len(ORDERS) * _GATES]
        )
        return cls(weights.reshape(len(ORDERS), _GATES), corrections)

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.corrections])

    def event_bits(self, counts: list[Tally], keys: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each event's byte under the model."""
        costs = np.empty(len(keys), np.float32)
        for batch in _iter_minibatches(np.arange(len(keys))):
            bits, inputs, gates, bit_prefixes = _mixer_inputs(
                counts, keys[batch], own=0
            )
            _, _, refined = self._log_odds(inputs, gates, bit_prefixes)
            costs[batch] = np.log1p(np.exp(np.where(bits, -refined, refined))).sum(
                axis=0, dtype=np.float64
            ) / np.log(2)
        return costs

    def text_bits(self, counts: list[Tally], events: Events) -> np.ndarray:
        """Return the code length in bits of each text under the model, including its end-of-text marker."""
        return events.text_sums(self.event_bits(counts, events.keys))

    def learn(
        self,
        counts: list[Tally],
        keys: np.ndarray,
        occurrences: np.ndarray,
        grad_squares: "Mixer",
    ) -> None:
        """Train with online AdaGrad on events already in ``counts``; ``grad_squares`` accumulates squared gradients.

        Each event is predicted from leave-one-out counts, so that the weights generalise to unseen text.
        """
        occurrences = occurrences.astype(np.float32)
        for batch in _iter_minibatches(np.argsort(mix64(keys))):
            bits, inputs, gates, bit_prefixes = _mixer_inputs(
                counts, keys[batch], own=1
            )
            mixed, apm_idx, refined = self._log_odds(inputs, gates, bit_prefixes)
            errors = (_sigmoid(mixed) - bits) * occurrences[batch]
            for weights, accumulator, context_inputs in zip(
                self.weights, grad_squares.weights, inputs, strict=True
            ):
                _adagrad_step(weights, accumulator, gates, errors * context_inputs)
            _adagrad_step(
                self.corrections,
                grad_squares.corrections,
                apm_idx,
                (_sigmoid(refined) - bits) * occurrences[batch],
            )

    def _log_odds(
        self, inputs: np.ndarray, gates: np.ndarray, bit_prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        mixed = np.clip(
            (self.weights.take(gates, axis=1) * inputs).sum(axis=0),
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )
        apm_idx = (
            bit_prefixes * _MAP_STEPS + np.rint(mixed).astype(np.int64) + _MAX_LOG_ODDS
        )
        return mixed, apm_idx, mixed + self.corrections.take(apm_idx)


def _iter_minibatches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _EVENTS_PER_STEP]
        for start in range(0, len(indices), _EVENTS_PER_STEP)
    )


def _context_byte_keys(keys: np.ndarray, order: int) -> np.ndarray:
    """Pack each event's context of the given order into an integer key, with its byte in the lowest 8 bits."""
    max_order = max(ORDERS)
    keys = keys.astype(np.int64)
    byte = keys >> 8 * max_order
    history = keys & (1 << 8 * max_order) - 1
    return history >> 8 * (max_order - order) << 8 | byte


def _mixer_inputs(
    counts: list[Tally], keys: np.ndarray, own: int
) -> tuple[np.ndarray, ...]:
    """Return the target bits, each context's log odds of a 1 bit, the gate indices and the bit prefixes.

    ``own`` occurrences of each event are subtracted from the counts. The gate encodes the bit position and the
    quantised observation counts of the two highest-order contexts.
    """
    byte = (keys >> 8 * max(ORDERS)).astype(np.int64)
    bit_position = np.arange(8)[:, None]
    bits = (byte >> 7 - bit_position & 1).astype(bool)
    observed, opposite = np.stack([tally.bit_counts(keys) for tally in counts], axis=1)
    zeros, ones = np.where(
        bits, [opposite, observed - own], [observed - own, opposite]
    ).astype(np.float32)
    evidence = np.minimum(
        np.ceil(np.log2(zeros[-2:] + ones[-2:] + 1) / 2), _EVIDENCE_LEVELS - 1
    ).astype(np.int64)
    gates = (
        bit_position * _EVIDENCE_LEVELS + evidence[0]
    ) * _EVIDENCE_LEVELS + evidence[1]
    bit_prefixes = (byte | 256) >> 8 - bit_position
    return bits, np.log((ones + _PRIOR) / (zeros + _PRIOR)), gates, bit_prefixes


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _adagrad_step(
    parameters: np.ndarray,
    grad_squares: np.ndarray,
    indices: np.ndarray,
    gradients: np.ndarray,
) -> None:
    gradient = np.bincount(indices.ravel(), gradients.ravel(), len(parameters)).astype(
        np.float32
    )
    grad_squares += gradient**2
    parameters -= _LEARNING_RATE * gradient / np.sqrt(grad_squares + 1)
