"""An adaptive, context-mixing range coder for one block of token ids.

Ids are ranked by frequency within the block, and the ranks are bucketed into 256 classes: one for each
of the 192 most frequent ids, and increasingly wide ones for the rest. The next class is predicted from
order-0, order-1 and order-2 counts, interpolated by how many observations each has, and is range
coded. The counts start at zero in every block and are updated during coding, so the decoder can
reproduce them. Ids within a wide class are about equally likely, so their offsets are stored as raw bits.

Order-2 counts only help for frequent contexts, so a match model also keeps a hash table from each pair of
ids to the id that last followed it. Its prediction is weighted by the observed hit rate, and a hit
needs no raw bits. The same model is used for every block size.

A block is split into lanes of consecutive ids. Each lane has a 32-bit range coder, all lanes share
the counts, and they advance in lockstep, which lets NumPy code thousands of ids per operation.
"""

from __future__ import annotations

import struct
from itertools import pairwise

import numpy as np

from eurotally.llm.words import lengths_to_offsets

_IDS_PER_LANE = 500
# Probabilities are recomputed before these steps: frequently at first, when the counts change most.
_MODEL_UPDATE_STEPS = (0, 1, 4, 14, 44, 120, 270)
_CLASS_BITS = 8
_NUM_CLASSES = 2**_CLASS_BITS
_NUM_SINGLETON_CLASSES = 192
# Number of preceding classes with their own order-2 counts when the last class is the most frequent one.
_NUM_CONTEXT_CLASSES = 128
_CONTEXT_BITS = 20
_STREAK_BITS = 3
_WEIGHT_BITS = 8
_PROBABILITY_BITS = 12
_WORD_BITS = 16
# Header fields: id count, distinct id count and encoded word count.
_HEADER_FORMAT = "<QII"


def encode(ids: np.ndarray) -> bytes:
    """Compress token ids into a header, the ids by rank, each lane's initial code, the encoded words and raw bits."""
    ids = ids.astype(np.intp)
    frequencies = np.bincount(ids, minlength=1)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    layout = _BlockLayout(len(ids), len(alphabet))
    rank_by_id = np.zeros(len(frequencies), np.uint32)
    rank_by_id[alphabet] = np.arange(len(alphabet))
    rank_matrix = np.resize(rank_by_id.take(ids), (layout.lanes, layout.steps)).T.copy()
    initial_codes, words, rare_ranks = _encode_ranks(rank_matrix, layout)
    rare_classes = layout.class_of.take(rare_ranks)
    raw_bits = _pack_bits(
        rare_ranks - layout.class_starts.take(rare_classes),
        layout.class_bits.take(rare_classes),
    )
    sections = (
        alphabet.astype("<u4"),
        initial_codes.astype("<u4"),
        words.astype("<u2"),
        raw_bits.astype("<u4"),
    )
    return struct.pack(_HEADER_FORMAT, len(ids), len(alphabet), len(words)) + b"".join(
        section.tobytes() for section in sections
    )


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` into unsigned 32-bit token ids."""
    n_ids, n_distinct, n_words = struct.unpack_from(_HEADER_FORMAT, data)
    layout = _BlockLayout(n_ids, n_distinct)
    offsets = np.cumsum(
        [
            struct.calcsize(_HEADER_FORMAT),
            4 * n_distinct,
            4 * layout.lanes,
            2 * n_words,
            len(data),
        ]
    )
    alphabet, initial_codes, words, raw_bits = (
        np.frombuffer(data[start:end], dtype)
        for (start, end), dtype in zip(pairwise(offsets), ("<u4", "<u4", "<u2", "<u4"))
    )
    return alphabet.take(
        _decode_ranks(initial_codes, words, _BitReader(raw_bits), layout).T
    ).ravel()[:n_ids]


class _BlockLayout:
    """The split of a block's ``n_ids`` ids into lanes, and of its ``n_distinct`` ranks into classes."""

    def __init__(self, n_ids: int, n_distinct: int) -> None:
        self.lanes = max(-(-n_ids // _IDS_PER_LANE), 1)
        self.steps = -(-n_ids // self.lanes)
        self.stretches = list(
            pairwise(
                [step for step in _MODEL_UPDATE_STEPS if step < self.steps]
                + [self.steps]
            )
        )
        for growth in range(1, _NUM_CLASSES):
            starts = list(range(_NUM_SINGLETON_CLASSES + 1))
            bits = [0] * _NUM_SINGLETON_CLASSES
            while len(bits) < _NUM_CLASSES:
                bits.append((starts[-1] * growth // (2 * _NUM_CLASSES)).bit_length())
                starts.append(starts[-1] + 2 ** bits[-1])
            if starts[-1] >= n_distinct:
                break
        self.class_starts = np.array(starts[:-1])
        self.class_bits = np.array(bits)
        self.class_of = (
            np.searchsorted(self.class_starts, np.arange(n_distinct), "right") - 1
        ).astype(np.uint8)


class _ContextModel:
    """Class counts per context, and the frequencies interpolated from them.

    A context is a lane's last two classes and maps to one table row. To keep the tables small, the
    rarer the last class, the fewer preceding classes get a row of their own.
    """

    def __init__(self, layout: _BlockLayout) -> None:
        classes = np.arange(_NUM_CLASSES)
        n_dedicated_rows = _NUM_CONTEXT_CLASSES // (classes + 1)
        self._rows_per_class = n_dedicated_rows + 1
        self._first_rows = lengths_to_offsets(self._rows_per_class)
        rows = self._first_rows[:-1, None] + np.minimum(
            classes, n_dedicated_rows[:, None]
        )
        self._row_starts = rows.ravel() * _NUM_CLASSES
        self._counts = np.zeros((self._first_rows[-1], _NUM_CLASSES), np.int32)
        self._history = np.zeros(layout.lanes, np.uint16)

    def row_starts(self) -> np.ndarray:
        """Return the flat offset of each lane's context row. Add a class to get its cell index."""
        return self._row_starts.take(self._history)

    def advance(self, classes: np.ndarray) -> None:
        """Shift the latest class into each lane's context."""
        self._history = (
            classes.astype(np.uint16) << _CLASS_BITS | self._history >> _CLASS_BITS
        )

    def learn(self, cells: np.ndarray) -> None:
        """Increment the counts of the coded cells."""
        np.add.at(self._counts.ravel(), cells, np.int32(1))

    def intervals(self) -> np.ndarray:
        """Return each cell's interval in its row's ``2 ** 12`` range: start (high word), nonzero width (low word)."""
        order1 = self._counts.take(self._first_rows[:-1], axis=0)
        for last_class, (start, end) in enumerate(
            pairwise(self._first_rows[: _NUM_CONTEXT_CLASSES + 1].tolist())
        ):
            np.add.reduce(
                self._counts[start:end], dtype=np.int32, out=order1[last_class]
            )
        probs = _interpolate_counts(
            order1.sum(axis=0, keepdims=True),
            np.full(_NUM_CLASSES, 1 / _NUM_CLASSES, np.float32),
        )
        probs = _interpolate_counts(order1, probs)
        probs = _interpolate_counts(
            self._counts, np.repeat(probs, self._rows_per_class, axis=0)
        )
        # Accumulate with eight extra bits of precision to avoid losing range to rounding.
        scaled_probs = (
            (probs * np.float32(2**_PROBABILITY_BITS - _NUM_CLASSES - 1 << 8))
            .astype(np.int32)
            .view(np.uint32)
        )
        ends = np.cumsum(scaled_probs, axis=1, dtype=np.uint32)
        ends >>= 8
        ends += np.arange(1, _NUM_CLASSES + 1, dtype=np.uint32)
        ends[:, -1] = 0
        starts = np.roll(ends, 1)
        ends[:, -1] = 2**_PROBABILITY_BITS
        return (starts << _WORD_BITS | ends - starts).ravel()


def _interpolate_counts(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Interpolate each row's counts with a lower-order distribution, weighted by the row's distinct class count.

    All row sums use integers, so the result is bit-identical across machines.
    """
    backoff_weight = (
        3
        * np.bitwise_count((counts != 0).view(np.uint64)).sum(
            axis=1, keepdims=True, dtype=np.int64
        )
        + 1
    )
    total = counts.sum(axis=1, keepdims=True, dtype=counts.dtype) + backoff_weight
    smoothed = backoff_weight.astype(np.float32) * lower_order
    np.add(smoothed, counts, out=smoothed, dtype=np.float32)
    return np.divide(smoothed, total.astype(np.float32), out=smoothed)


class _MatchModel:
    """A hash table from two ranks to the rank that last followed them and its streak of consecutive occurrences."""

    def __init__(self, layout: _BlockLayout) -> None:
        self._table = np.zeros(2**_CONTEXT_BITS, np.uint32)
        self._outcomes = np.zeros((2**_STREAK_BITS, 2), np.int64)
        self._recent = [np.empty(0, np.uint8)]
        self._slots = np.zeros(layout.lanes, np.intp)
        self._streaks = np.zeros(layout.lanes, np.uint8)
        self.ranks, self._last = np.zeros((2, layout.lanes), np.uint32)

    def reweigh(self) -> None:
        """Set the context model's share of the range to the miss rate for each streak length, at least 1/16."""
        self._outcomes += np.bincount(
            np.concatenate(self._recent), minlength=self._outcomes.size
        ).reshape(-1, 2)
        del self._recent[1:]
        miss_rates = (self._outcomes[:, 0] + 1 << _WEIGHT_BITS) // (
            self._outcomes.sum(axis=1) + 1
        )
        self._left = np.clip(
            miss_rates, 2**_WEIGHT_BITS // 16, 2**_WEIGHT_BITS - 1
        ).astype(np.uint32)

    def divide(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each range, returning the context model's frequency unit and the width left for the predicted rank."""
        units = (ranges >> _PROBABILITY_BITS) * self._left.take(
            self._streaks
        ) >> _WEIGHT_BITS
        return units, ranges - (units << _PROBABILITY_BITS)

    def advance(self, ranks: np.ndarray, is_hit: np.ndarray) -> None:
        """Record each lane's rank and predict the next. If lanes collide on a slot, the last write wins."""
        hits = is_hit.view(np.uint8)
        self._recent.append(self._streaks + self._streaks + hits)
        streaks = self._streaks * hits
        self._table.put(
            self._slots,
            ranks << _STREAK_BITS
            | streaks + (streaks < 2**_STREAK_BITS - 1).view(np.uint8),
        )
        hashes = (self._last * np.uint32(0x85EBCA6B) + ranks + 1) * np.uint32(
            0x9E3779B1
        )
        self._last, self._slots = ranks, (hashes >> 32 - _CONTEXT_BITS).astype(np.intp)
        entries = self._table.take(self._slots)
        self.ranks, self._streaks = (
            entries >> _STREAK_BITS,
            entries.astype(np.uint8) & 2**_STREAK_BITS - 1,
        )


class _CoderState:
    """State maintained by both the encoder and the decoder: the models and each lane's range.

    Within a range, class intervals are in order, and the match interval directly precedes the predicted class.
    """

    def __init__(self, layout: _BlockLayout) -> None:
        self._layout = layout
        self._counts = _ContextModel(layout)
        self.guesses = _MatchModel(layout)
        self._ranges = np.full(layout.lanes, 2**32 - 1, np.uint32)

    def update(self) -> None:
        """Recompute the predictions from everything coded so far."""
        self.intervals = self._counts.intervals()
        self.guesses.reweigh()
        self._predict()

    def locate(
        self, code_offsets: np.ndarray, class_lookup: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class at each offset from the range's lower bound, and whether the match model hit."""
        match_starts = self._units * (
            self.intervals.take(self._rows + self._guessed) >> _WORD_BITS
        )
        match_offsets = np.minimum(
            code_offsets - np.minimum(code_offsets, match_starts), self._bonus
        )
        classes = class_lookup.take(
            (self._rows << _PROBABILITY_BITS - _CLASS_BITS)
            + (code_offsets - match_offsets) // self._units
        )
        return classes, (classes == self._guessed) & (
            (classes < _NUM_SINGLETON_CLASSES) | (match_offsets < self._bonus)
        )

    def narrow(
        self, ranks: np.ndarray, classes: np.ndarray, is_hit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to a rank. Return the lower-bound increments and which lanes renormalize by one word."""
        cells = self._rows + classes
        intervals = self.intervals.take(cells)
        low_deltas = self._units * (intervals >> _WORD_BITS) + self._bonus * (
            (classes >= self._guessed) & ~is_hit
        )
        uses_class_interval = (classes < _NUM_SINGLETON_CLASSES) | ~is_hit
        self._ranges = (
            self._units * (intervals & 2**_WORD_BITS - 1) * uses_class_interval
            + self._bonus * is_hit
        )
        needs_renorm = self._ranges < 2**_WORD_BITS
        self._ranges <<= needs_renorm * np.uint32(_WORD_BITS)
        self._counts.learn(cells)
        self._counts.advance(classes)
        self.guesses.advance(ranks, is_hit)
        self._predict()
        return low_deltas, needs_renorm

    def _predict(self) -> None:
        self._rows, self._guessed = (
            self._counts.row_starts(),
            self._layout.class_of.take(self.guesses.ranks),
        )
        self._units, self._bonus = self.guesses.divide(self._ranges)


def _encode_ranks(
    rank_matrix: np.ndarray, layout: _BlockLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's initial 32-bit code, the remaining words and the ranks needing raw bits, in decoding order.

    In the forward pass, each rank raises its lane's lower bound and narrows the range.
    The backward pass sums the increments, least significant first, which propagates all carries.
    """
    coder = _CoderState(layout)
    steps = []
    rare_ranks = [np.empty(0, np.uint32)]
    for start, end in layout.stretches:
        coder.update()
        for ranks in rank_matrix[start:end]:
            classes = layout.class_of.take(ranks)
            is_hit = ranks == coder.guesses.ranks
            rare_ranks.append(
                ranks.compress((classes >= _NUM_SINGLETON_CLASSES) & ~is_hit)
            )
            steps.append(coder.narrow(ranks, classes, is_hit))

    code_offsets = np.zeros(layout.lanes, np.uint32)
    words = [np.empty(0, np.uint16)]
    for low_deltas, needs_renorm in reversed(steps):
        words.append(code_offsets.compress(needs_renorm).astype(np.uint16))
        code_offsets = (
            code_offsets >> needs_renorm * np.uint32(_WORD_BITS)
        ) + low_deltas
    return code_offsets, np.concatenate(words[::-1]), np.concatenate(rare_ranks)


def _decode_ranks(
    initial_codes: np.ndarray,
    words: np.ndarray,
    bit_reader: _BitReader,
    layout: _BlockLayout,
) -> np.ndarray:
    """Decode ranks by mirroring the encoder. ``code_offsets`` holds each lane's code minus its lower bound."""
    coder = _CoderState(layout)
    code_offsets = initial_codes.astype(np.uint32)
    rank_matrix = np.empty((layout.steps, layout.lanes), np.uint32)
    for start, end in layout.stretches:
        coder.update()
        cell_classes = np.tile(
            np.arange(_NUM_CLASSES, dtype=np.uint8),
            len(coder.intervals) // _NUM_CLASSES,
        )
        class_lookup = cell_classes.repeat(coder.intervals & 2**_WORD_BITS - 1)
        for ranks in rank_matrix[start:end]:
            classes, is_hit = coder.locate(code_offsets, class_lookup)
            ranks[:] = np.where(is_hit, coder.guesses.ranks, classes)
            (rare_lanes,) = ((classes >= _NUM_SINGLETON_CLASSES) & ~is_hit).nonzero()
            rare_classes = classes.take(rare_lanes).astype(np.intp)
            ranks[rare_lanes] = layout.class_starts.take(
                rare_classes
            ) + bit_reader.read(layout.class_bits.take(rare_classes))
            low_deltas, needs_renorm = coder.narrow(ranks, classes, is_hit)
            code_offsets -= low_deltas
            (renorm_lanes,) = needs_renorm.nonzero()
            code_offsets[renorm_lanes], words = (
                code_offsets.take(renorm_lanes) << _WORD_BITS
                | words[: len(renorm_lanes)],
                words[len(renorm_lanes) :],
            )
    return rank_matrix


def _pack_bits(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Bit-pack ``values`` with the given bit ``widths`` into contiguous 32-bit words."""
    offsets = lengths_to_offsets(widths)
    words64 = np.zeros(offsets[-1] // 32 + 2, np.int64)
    np.add.at(words64, offsets[:-1] >> 5, values << (offsets[:-1] & 31))
    return words64 & 2**32 - 1 | np.roll(words64 >> 32, 1)


class _BitReader:
    """A sequential reader that unpacks the output of ``_pack_bits`` in batches."""

    def __init__(self, words: np.ndarray) -> None:
        self._spanning = words[1:].astype(np.int64) << 32 | words[:-1]
        self._position = 0

    def read(self, widths: np.ndarray) -> np.ndarray:
        offsets = widths.cumsum() - widths + self._position
        self._position += widths.sum()
        return self._spanning.take(offsets >> 5) >> (offsets & 31) & (1 << widths) - 1
