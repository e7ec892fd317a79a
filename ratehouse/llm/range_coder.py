"""Compress a block of token ids with an adaptive context-mixing model and a range coder.

Three predictions of the next id are mixed linearly: the frequencies of all ids so far (order 0),
the id that last followed the current id (order 1), and the id that last followed the current two
ids (order 2). Mixer weights are learned during coding, with a separate set for each pattern of
recent hits and misses. The decoder replays every update, so the only initial state a block needs
is the set of ids it uses.

A block is split into lanes of consecutive ids. Each lane has its own coder, but all lanes share the
model and advance in lockstep, so each step is a few vectorized operations. All arithmetic is exact.
"""

import struct
import zlib

import numpy as np

from ratehouse.llm.arrays import gather, downcast_unsigned

# A probability is a weight times an order-0 frequency, in units of 2 ** -_TOTAL_BITS.
_FREQUENCY_BITS, _WEIGHT_BITS = 18, 6
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << _FREQUENCY_BITS

_ORDER_2_BITS = 17
_MIXER_CONTEXTS = 32
_MAX_LANES, _MIN_LANE_IDS = 8192, 192

# A coder renormalizes by one word when its range drops below 2 ** _LEAST_BITS. The combined bit
# width fits in the 53-bit significand of a double, where division is exact and much faster.
_LEAST_BITS, _WORD_BYTES = 28, 3
_WORD_BITS = 8 * _WORD_BYTES
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = 1 << (_LEAST_BITS + _WORD_BITS)

# Header fields: id count, lane count, byte size of the deflated bitmap of used ids, and CRC-32 of
# the ids. The header is followed by the bitmap, each lane's word count, and then the words.
_HEADER = struct.Struct("<4I")


class CorruptBlockError(ValueError):
    """Raised when a decoded block does not match its checksum."""


class _ContextMixer:
    """Context-mixing model. Each step calls ``predict``, then ``interval`` and ``update``.

    The last two take the actual symbols. Two-row arrays hold orders 1 and 2. Each context table
    entry packs the predicted symbol with two low bits recording whether its last two predictions hit.
    """

    def __init__(self, symbols: int, num_lanes: int):
        self._steps = 0
        self._counts = np.zeros(symbols, np.int64)
        self._uncounted = [np.zeros(0, np.int64)]
        self._table = np.zeros(symbols + (1 << _ORDER_2_BITS), np.int32)
        self._contexts = np.repeat([[0], [symbols]], num_lanes, axis=1)
        self._history = np.zeros(num_lanes, np.uint32)
        self._credit = np.repeat([[1024], [256], [256]], _MIXER_CONTEXTS, axis=1)
        self._refresh_frequencies()
        self._refresh_weights()

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions and their mixer weights."""
        self._entries = gather(self._table, self._contexts)
        self._guesses, hit_history = self._entries >> 2, self._entries & 3
        orders_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            hit_history[0] << 3 | hit_history[1] << 1 | orders_agree
        ).astype(np.int64)
        weights = gather(self._weights, self._situation)
        self._scale, self._spikes = weights[0], weights[1:]

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative mixed probability below each symbol, and the symbol's own."""
        self._hits = self._guesses == symbols
        order0_below, self._plain = gather(self._frequencies, symbols) * self._scale
        self._guessed, predicted_below = self._spikes * self._hits, self._spikes * (
            self._guesses < symbols
        )
        return (
            order0_below + predicted_below[0] + predicted_below[1],
            self._plain + self._guessed[0] + self._guessed[1],
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets``.

        Subtracts the probability mass of the order-1 and order-2 predictions, then inverts the
        order-0 CDF.
        """
        predicted_mass = (
            targets - gather(self._frequencies[0], self._guesses) * self._scale
        )
        swapped = self._guesses[1] < self._guesses[0]
        predicted_mass[0] -= self._spikes[1] * swapped
        predicted_mass[1] -= self._spikes[0] * ~swapped
        predicted_mass = np.minimum(predicted_mass, self._spikes) * (predicted_mass > 0)
        if self._symbol_at is None:
            self._symbol_at = downcast_unsigned(np.arange(len(self._counts))).repeat(
                self._frequencies[1]
            )
        order0_targets = (
            (targets - predicted_mass[0] - predicted_mass[1]) / self._scale
        ).astype(np.int64)
        return self._symbol_at.take(order0_targets, mode="clip").astype(np.int32)

    def update(self, symbols: np.ndarray) -> None:
        """Update the model with the actual symbols. If lanes share a context, the last write wins."""
        entries = (self._entries & 1) << 1 | self._hits | symbols << 2
        self._table[self._contexts.ravel()] = entries.ravel()
        symbol_hashes = symbols.view(np.uint32) * np.uint32(2654435761)
        bigram_hashes = (symbol_hashes + self._history) >> (32 - _ORDER_2_BITS)
        self._contexts[0], self._contexts[1] = symbols, bigram_hashes + len(
            self._counts
        )
        self._history = symbol_hashes * np.uint32(40503)

        self._steps += 1
        self._uncounted.append(symbols)
        is_power_of_two = self._steps.bit_count() == 1
        if is_power_of_two or self._steps % 32 == 0:
            self._share_credit()
            self._refresh_weights()
        if is_power_of_two or self._steps % 64 == 0:
            self._refresh_frequencies()

    def _share_credit(self) -> None:
        """Credit each order with its share of the probability assigned to the actual symbol."""
        contributions = np.array([self._plain, *self._guessed], np.int64)
        self._credit -= self._credit >> 1
        for credit, share in zip(
            self._credit, (contributions << 8) // contributions.sum(axis=0)
        ):
            np.add.at(credit, self._situation, share)

    def _refresh_weights(self) -> None:
        """Recompute mixer weights, with a floor so that each order can recover when the text changes."""
        context_weights = 1 + self._credit[1:] * (
            (1 << _WEIGHT_BITS) - 3
        ) // self._credit.sum(axis=0)
        order0_weight = (1 << _WEIGHT_BITS) - context_weights.sum(axis=0)
        self._weights = np.array(
            [order0_weight, *(context_weights << _FREQUENCY_BITS)], np.int32
        )

    def _refresh_frequencies(self) -> None:
        num_symbols = len(self._counts)
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=num_symbols
        )
        smoothed = 4 * self._counts + 1
        frequencies = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - num_symbols) // smoothed.sum()
        )
        self._frequencies = np.array(
            [np.cumsum(frequencies) - frequencies, frequencies], np.int32
        )
        self._uncounted, self._symbol_at = [], None


def encode(ids: np.ndarray) -> bytes:
    """Compress unsigned ids below ``MAX_VOCABULARY``."""
    if ids.max(initial=0) >= MAX_VOCABULARY:
        raise ValueError(f"token ids must be below {MAX_VOCABULARY}")
    is_used = np.bincount(ids) > 0
    num_lanes = min(max(len(ids) // _MIN_LANE_IDS, 1), _MAX_LANES)
    symbols = gather(downcast_unsigned(np.cumsum(is_used) - is_used), ids)
    steps = np.pad(symbols, (0, -len(ids) % num_lanes)).reshape(num_lanes, -1).T
    model = _ContextMixer(is_used.sum(), num_lanes)

    # Each lane writes at most one word per step, plus two at the end, with a stride of ``num_lanes``.
    words = np.zeros((len(steps) + 2) * num_lanes, np.int32)
    positions = np.arange(num_lanes)
    low, width = np.zeros(num_lanes, np.int64), np.full(num_lanes, _FULL_RANGE)

    def emit(lanes: np.ndarray) -> None:
        lane_low = gather(low, lanes)
        lane_positions = gather(positions, lanes)
        words[lane_positions] = (lane_low >> _LEAST_BITS).astype(np.int32)
        positions[lanes] = lane_positions + num_lanes
        low[lanes] = (lane_low & ((1 << _LEAST_BITS) - 1)) << _WORD_BITS

    for step in steps:
        symbols = step.astype(np.int32)
        model.predict()
        cum_prob, prob = model.interval(symbols)
        model.update(symbols)
        unit = width >> _TOTAL_BITS
        low += unit * cum_prob
        width = unit * prob
        renorm_lanes = np.flatnonzero(width < 1 << _LEAST_BITS)
        emit(renorm_lanes)
        width[renorm_lanes] = gather(width, renorm_lanes) << _WORD_BITS
    # Flush: two words of a value well inside the final range identify it regardless of trailing bits.
    low += 1 << (_LEAST_BITS - 1)
    emit(np.arange(num_lanes))
    emit(np.arange(num_lanes))

    word_counts = positions // num_lanes
    is_written = np.arange(word_counts.max()) < word_counts[:, None]
    stream = words[: is_written.size].reshape(-1, num_lanes).T[is_written]
    # Propagate the carry from each overflowed word into the preceding word.
    while (carry := stream >> _WORD_BITS).any():
        stream &= _WORD_MASK
        stream[:-1] += carry[1:]
    payload = np.concatenate([word_counts.astype("<i4"), stream], dtype="<i4").view(
        np.uint8
    )
    bitmap = zlib.compress(np.packbits(is_used))
    header = _HEADER.pack(
        len(ids), num_lanes, len(bitmap), zlib.crc32(ids.astype("<u4"))
    )
    return header + bitmap + payload.reshape(-1, 4)[:, :_WORD_BYTES].tobytes()


def decode(block: bytes) -> np.ndarray:
    """Decompress a block and return its ids as little-endian unsigned 32-bit integers."""
    num_ids, num_lanes, bitmap_bytes, checksum = _HEADER.unpack_from(block)
    bitmap = zlib.decompress(block[_HEADER.size : _HEADER.size + bitmap_bytes])
    used_ids = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        "<u4"
    )
    packed = block[_HEADER.size + bitmap_bytes :]
    payload = np.ndarray(
        len(packed) // _WORD_BYTES, "<u4", packed + b"\0", strides=(_WORD_BYTES,)
    )
    word_counts, stream = np.split(payload & _WORD_MASK, [num_lanes])

    # The decoder state is a few bits wider than two words, so each read crosses a word boundary.
    extra_bits = _LEAST_BITS - _WORD_BITS
    lookahead = ((stream << extra_bits) & _WORD_MASK) | np.roll(stream, -1) >> (
        _WORD_BITS - extra_bits
    )
    positions = np.cumsum(word_counts, dtype=np.int64) - word_counts + 1
    code = stream[positions - 1].astype(np.int64) << _LEAST_BITS
    code |= stream[positions] << extra_bits | lookahead[positions]
    width = np.full(num_lanes, _FULL_RANGE)

    model = _ContextMixer(len(used_ids), num_lanes)
    steps = np.empty(
        (-(-num_ids // num_lanes), num_lanes), np.min_scalar_type(len(used_ids))
    )
    for step in steps:
        unit = width >> _TOTAL_BITS
        model.predict()
        step[:] = symbols = model.find((code / unit).astype(np.int32))
        cum_prob, prob = model.interval(symbols)
        model.update(symbols)
        code -= unit * cum_prob
        width = unit * prob
        renorm_lanes = np.flatnonzero(width < 1 << _LEAST_BITS)
        positions[renorm_lanes] = next_positions = gather(positions, renorm_lanes) + 1
        code[renorm_lanes] = gather(code, renorm_lanes) << _WORD_BITS | gather(
            lookahead, next_positions
        )
        width[renorm_lanes] = gather(width, renorm_lanes) << _WORD_BITS

    ids = gather(used_ids, steps.T.ravel()[:num_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
