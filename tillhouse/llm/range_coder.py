"""An adaptive context-mixing range coder for one block of token ids.

A block is split into *lanes* of consecutive ids. Each lane has its own range coder. All lanes
advance in lockstep and share one model, so each step takes only a few vectorized NumPy operations.
The model is reset for every block and uses only integer arithmetic, so blocks can be decoded
independently and on any platform.

Block layout (little-endian): the header, the digit count of each lane (16 bits), the digits of all
lanes (32 bits each), and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID1"
# Header fields: magic bytes, id count, vocabulary size, lane count, and CRC-32 of the ids.
HEADER_FORMAT = "<4sIIII"
# Deliberately not a power of two, which would cause cache conflicts between lanes.
IDS_PER_LANE = 1000
# Ids are transposed between lane-major and step-major order this many rows at a time to fit cache.
STRIP_ROWS = 64

# A probability is a mixing weight times a frequency, both fixed-point with these bit widths.
WEIGHT_BITS = 8
FREQUENCY_BITS = 20
MAX_VOCABULARY = 2 ** (FREQUENCY_BITS - 1)

PAIR_SLOTS = 2**18
PAIR_MULTIPLIER = 0x9E3779B1
CONFIDENCE_BITS = 3
MAX_CONFIDENCE = 2**CONFIDENCE_BITS - 1
MIXER_STATES = 2 ** (2 * CONFIDENCE_BITS + 1)
# The mixer has few weights, so it is trained on only this many lanes.
MIXER_LANES = 256
# Frequencies and weights are refreshed after 1, 2, 4, ... steps, and then at this interval.
REFRESH_INTERVAL_STEPS = 128
# Right-shifting an int32 by this gives a mask: all ones if it is negative, otherwise zero.
SIGN_BIT = 31

DIGIT_BITS = 32
DIGIT_MASK = 2**DIGIT_BITS - 1
FULL_RANGE = 2**63 - 1
RENORMALIZE_THRESHOLD = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


class _ContextMixingModel:
    """Model the distribution of each lane's next id as a weighted mean of three predictions.

    Order 0 is the frequency of each id so far. Orders 1 and 2 each predict a single id, chosen by
    a streaming majority vote among the ids that followed the same one-id or two-id context. The
    weights depend on the confidence of each vote and on whether the two predictions agree, and
    are learned by online EM.

    Two-row arrays hold orders 1 and 2. Conditions are all-ones or all-zeros bitmasks, because
    NumPy is several times slower when it mixes booleans with integers.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        # The order-2 slots come first, followed by the order-1 slots.
        self._votes = np.zeros(PAIR_SLOTS + vocab_size, np.int32)
        self._slots = np.repeat([[PAIR_SLOTS], [0]], num_lanes, axis=1)
        self._last = np.zeros(num_lanes, np.int32)
        self._credit = np.full((3, MIXER_STATES), 2**WEIGHT_BITS)
        self._new_ids = np.empty((REFRESH_INTERVAL_STEPS, num_lanes), np.int32)
        # Mixer training samples since the last refresh: the state and each order's contribution.
        self._lessons = np.empty(
            (4, REFRESH_INTERVAL_STEPS, min(num_lanes, MIXER_LANES)), np.int32
        )
        self._steps = self._unlearned = 0
        self._renew()
        self._predict()

    def _renew(self) -> None:
        frequency_budget = 2**FREQUENCY_BITS - len(self._counts)
        smoothed_counts = self._counts * 64 + 1
        self._sizes = 1 + smoothed_counts * frequency_budget // smoothed_counts.sum()
        self._starts = np.append(0, np.cumsum(self._sizes)).astype(np.int32)
        self._owners = None
        weights = self._credit[1:] * (2**WEIGHT_BITS - 1) // self._credit.sum(axis=0)
        self._share_table = (weights[0] << WEIGHT_BITS | weights[1]).astype(np.int32)

    def _predict(self) -> None:
        entries = self._votes.take(self._slots, mode="wrap")
        self._guesses, self._trust = (
            entries >> CONFIDENCE_BITS,
            entries & MAX_CONFIDENCE,
        )
        predictions_agree = (self._guesses[0] == self._guesses[1]).astype(np.int32)
        self._state = (
            self._trust[0] << CONFIDENCE_BITS | self._trust[1]
        ) << 1 | predictions_agree
        packed_weights = self._share_table.take(self._state, mode="wrap")
        self._weights = np.empty_like(entries)
        np.right_shift(packed_weights, WEIGHT_BITS, out=self._weights[0])
        np.bitwise_and(packed_weights, 2**WEIGHT_BITS - 1, out=self._weights[1])
        self._base = 2**WEIGHT_BITS - self._weights[0] - self._weights[1]
        self._weights <<= FREQUENCY_BITS

    def _learn(self) -> None:
        states, *contributions = (
            self._lessons[:, : self._unlearned].astype(np.int64).reshape(4, -1)
        )
        for ids in self._new_ids[: self._unlearned]:
            np.add.at(self._counts, ids.astype(np.intp), 1)
        self._unlearned = 0
        self._credit -= self._credit >> 1
        total = sum(contributions)
        for responsibilities, contribution in zip(self._credit, contributions):
            np.add.at(responsibilities, states, (contribution << WEIGHT_BITS) // total)
        self._renew()

    def _vote(self, deltas: np.ndarray, hit_mask: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss, replacing the prediction below zero."""
        confidence = self._trust + (~hit_mask | 1)
        replace_mask = confidence >> SIGN_BIT
        # Clamp both -1 and MAX_CONFIDENCE + 1 back into range.
        confidence -= confidence >> CONFIDENCE_BITS
        entries = (
            self._guesses - (deltas & replace_mask)
        ) << CONFIDENCE_BITS | confidence
        self._votes[self._slots.ravel()] = entries.ravel()

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return, for each lane, the id whose interval contains the target cumulative frequency."""
        if self._owners is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._owners = np.repeat(ids, self._sizes)
        (weight1, weight2), (prediction1, prediction2) = self._weights, self._guesses
        # A prediction's weight sits at the start of its id's interval. Removing both leaves order 0.
        offsets = self._starts.take(self._guesses, mode="wrap")
        swap_mask = (prediction2 - prediction1) >> SIGN_BIT
        np.subtract(
            targets - (weight2 & swap_mask), self._base * offsets[0], out=offsets[0]
        )
        np.subtract(
            targets - (weight1 & ~swap_mask), self._base * offsets[1], out=offsets[1]
        )
        offsets = np.minimum(offsets & ~(offsets >> SIGN_BIT), self._weights)
        return self._owners.take(
            (targets - offsets[0] - offsets[1]) // self._base, mode="clip"
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's id, and advance the model one step."""
        deltas = self._guesses - ids
        below_mask = deltas >> SIGN_BIT
        hit_mask = (deltas - 1) >> SIGN_BIT ^ below_mask
        weights_below = self._weights & below_mask
        hit_weights = self._weights & hit_mask
        indices = ids.astype(np.intp)
        order0_start = self._starts.take(indices, mode="wrap")
        order0_size = self._base * (
            self._starts[1:].take(indices, mode="wrap") - order0_start
        )
        start = self._base * order0_start + weights_below[0] + weights_below[1]

        self._vote(deltas, hit_mask)
        np.add(indices, PAIR_SLOTS, out=self._slots[0])
        self._slots[1] = (self._last * (PAIR_MULTIPLIER % PAIR_SLOTS) + ids) & (
            PAIR_SLOTS - 1
        )
        self._last = self._new_ids[self._unlearned]
        self._last[:] = ids
        sample = self._lessons[:, self._unlearned]
        sample[0], sample[1] = self._state[:MIXER_LANES], order0_size[:MIXER_LANES]
        sample[2:] = hit_weights[:, :MIXER_LANES]
        self._steps += 1
        self._unlearned += 1
        if self._steps.bit_count() == 1 or self._steps % REFRESH_INTERVAL_STEPS == 0:
            self._learn()
        self._predict()
        return start.astype(np.int64), (
            order0_size + hit_weights[0] + hit_weights[1]
        ).astype(np.int64)


def _transpose(ids: np.ndarray) -> np.ndarray:
    transposed = np.empty(ids.shape[::-1], np.int32)
    for row in range(0, len(ids), STRIP_ROWS):
        transposed[:, row : row + STRIP_ROWS] = ids[row : row + STRIP_ROWS].T
    return transposed


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress a non-empty array of token ids in the range [0, `vocab_size`)."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}."
        )
    num_lanes = -(-len(ids) // IDS_PER_LANE)
    ids_by_lane = np.pad(np.asarray(ids, np.int32), (0, -len(ids) % num_lanes)).reshape(
        num_lanes, -1
    )
    model = _ContextMixingModel(vocab_size, num_lanes)
    range_width = np.full(num_lanes, FULL_RANGE)
    # A lane's code is the sum of its interval starts. Accumulate one partial sum per output digit
    # and defer carry propagation to the end.
    partial_sums = np.zeros((ids_by_lane.shape[1] + 2) * num_lanes, np.int64)
    low = np.zeros(num_lanes, np.int64)
    write_pos = np.arange(num_lanes)
    for step_ids in _transpose(ids_by_lane):
        start, size = model.advance(step_ids)
        scale = range_width >> (WEIGHT_BITS + FREQUENCY_BITS)
        low += scale * start
        range_width = scale * size
        (renorm_lanes,) = (range_width < RENORMALIZE_THRESHOLD).nonzero()
        positions = write_pos[renorm_lanes]
        partial_sums[positions], write_pos[renorm_lanes] = (
            low[renorm_lanes],
            positions + num_lanes,
        )
        low[renorm_lanes] = 0
        range_width[renorm_lanes] <<= DIGIT_BITS
    partial_sums[write_pos] = low
    digit_counts = write_pos // num_lanes + 2
    partial_sums = partial_sums.reshape(-1, num_lanes)[: digit_counts.max()]
    digits = partial_sums >> DIGIT_BITS
    for i in range(len(digits) - 1, 0, -1):
        digits[i] += partial_sums[i - 1] & DIGIT_MASK
        digits[i - 1] += digits[i] >> DIGIT_BITS
    body = (
        struct.pack(
            HEADER_FORMAT, MAGIC, len(ids), vocab_size, num_lanes, ids_crc32(ids)
        )
        + digit_counts.astype("<u2").tobytes()
        + digits.astype("<u4")
        .T[np.arange(len(digits)) < digit_counts[:, None]]
        .tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, raising `CorruptBlockError` if either checksum fails."""
    if block[:4] != MAGIC or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]:
        raise CorruptBlockError(
            "A token block is damaged: its bytes fail their checksum."
        )
    _, num_ids, vocab_size, num_lanes, checksum = struct.unpack_from(
        HEADER_FORMAT, block
    )
    body = memoryview(block)[struct.calcsize(HEADER_FORMAT) :]
    digit_counts = np.frombuffer(body[: 2 * num_lanes], "<u2").astype(np.int64)
    digits = np.frombuffer(body[2 * num_lanes :], "<u4")
    read_pos = np.cumsum(digit_counts) - digit_counts + 1
    code = digits[read_pos - 1].astype(np.int64) << DIGIT_BITS | digits[read_pos]
    model = _ContextMixingModel(vocab_size, num_lanes)
    range_width = np.full(num_lanes, FULL_RANGE)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = range_width >> (WEIGHT_BITS + FREQUENCY_BITS)
        step_ids[:] = model.find((code // scale).astype(np.int32))
        start, size = model.advance(step_ids)
        code -= scale * start
        range_width = scale * size
        (renorm_lanes,) = (range_width < RENORMALIZE_THRESHOLD).nonzero()
        read_pos[renorm_lanes] = positions = read_pos[renorm_lanes] + 1
        range_width[renorm_lanes] <<= DIGIT_BITS
        code[renorm_lanes] = code[renorm_lanes] << DIGIT_BITS | digits[positions]
    ids = _transpose(ids_by_step).ravel()[:num_ids]
    if ids_crc32(ids) != checksum:
        raise CorruptBlockError(
            "A token block is damaged: its ids fail their checksum."
        )
    return ids
