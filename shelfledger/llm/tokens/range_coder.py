"""An adaptive context-mixing range coder for token ids.

The next-token distribution mixes three predictors: the most likely id given the previous two (order 2),
the most likely id given the previous one (order 1), and the id frequencies seen so far (order 0). Mixing
weights are learned online, separately for each combination of the two predictions' confidence levels and
whether they agree. The distribution drives a range coder with 64 bits of state.

Each block starts with a fresh model so it can be decoded independently, and stores checksums of both its bytes
and its ids. For vectorization, a block is split into *lanes* of consecutive ids that advance in lockstep. Each
lane has its own coder state and all lanes share the model, so a step takes only a few array operations.

Block layout (little-endian): the magic ``IDR1``; the CRC-32 of the remaining bytes; the id count, alphabet size
and CRC-32 of the ids (32 bits each); the code word count of each lane (16 bits each); the 32-bit code words.
"""

import struct
import zlib

import numpy as np

_MAGIC = b"IDR1"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")
_IDS_PER_LANE = 512

# Probabilities are 32-bit fixed point: the predictor's weight, multiplied by the id's frequency for order 0.
_WEIGHT_BITS = 12
_FREQUENCY_BITS = 20
_WORD_BITS = 32
_WORD_RANGE = 1 << _WORD_BITS
MAX_ALPHABET = 1 << (_FREQUENCY_BITS - 1)

_PAIR_CONTEXTS = 1 << 18
_PAIR_MULTIPLIER = 40_503
_NUM_MIXERS = 32
_NUM_PREDICTORS = 3
_ORDER_0 = 2
_REFRESH_STEPS = 128

# Each context entry packs the predicted id above a 2-bit saturating confidence counter. Both tables are indexed by
# confidence, plus 4 on a hit. A hit increments it, a miss decrements it, and a miss at 0 replaces the prediction.
_CONFIDENCE_CHANGE = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)
_REPLACE_FLAGS = np.array([1, 0, 0, 0, 0, 0, 0, 0], np.int32)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MajorityVotePredictor:
    """Predicts the next id for each context by majority vote over recent observations."""

    def __init__(self, num_contexts: int) -> None:
        self._entries = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.ids, self.confidence = self._found >> 2, self._found & 3

    def learn(self, ids: np.ndarray) -> None:
        transitions = (self.confidence + (ids == self.ids) * np.int32(4)).astype(
            np.intp
        )
        delta = _CONFIDENCE_CHANGE.take(transitions) + _REPLACE_FLAGS.take(
            transitions
        ) * ((ids << 2) - self._found)
        self._entries[self._contexts] = self._found + delta


class _ContextModel:
    """Adaptive model used by both encoder and decoder. ``ids`` has one row per step, read only after it is coded."""

    def __init__(self, ids: np.ndarray, alphabet_size: int) -> None:
        self._ids, self._alphabet = ids, alphabet_size
        self._choices = np.zeros(ids.shape, np.uint8)
        self._id_counts = np.zeros(alphabet_size, np.int64)
        self._choice_counts = np.zeros(_NUM_MIXERS * _NUM_PREDICTORS, np.int64)
        self._counted = 0
        self._last = self._before_last = np.zeros(ids.shape[1], np.intp)
        self.order_1 = _MajorityVotePredictor(alphabet_size)
        self.order_2 = _MajorityVotePredictor(_PAIR_CONTEXTS)

    def predict(self, step: int) -> np.ndarray:
        """Run the predictors and return each lane's mixer offset into ``weights`` and ``weights_before``."""
        if step % _REFRESH_STEPS == 0 or step & (step - 1) == 0:
            self._refresh(step)
        self.order_1.look_up(self._last)
        self.order_2.look_up(
            (self._before_last * _PAIR_MULTIPLIER + self._last) & (_PAIR_CONTEXTS - 1)
        )
        mixer_indices = (
            (self.order_2.confidence << 3)
            + (self.order_1.confidence << 1)
            + (self.order_1.ids == self.order_2.ids)
        )
        return (mixer_indices * _NUM_PREDICTORS).astype(np.intp)

    def interval(
        self, weight_indices: np.ndarray, use_order_0: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size, on a 2^32 scale, of each id's interval within its predictor's range."""
        frequency_indices = ((ids + 1) * use_order_0).astype(np.intp)
        weights = self.weights.take(weight_indices)
        starts = self.weights_before.take(
            weight_indices
        ) + weights * self._frequencies_before.take(frequency_indices)
        return starts, weights * self._frequencies.take(frequency_indices)

    def id_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the ids whose order-0 intervals contain the given cumulative frequency slots."""
        if self._slot_ids is None:
            ids = np.arange(self._alphabet, dtype=np.min_scalar_type(self._alphabet))
            self._slot_ids = np.repeat(ids, self._frequencies[1:].view(np.int64))
        return self._slot_ids.take(slots.view(np.int64), mode="clip")

    def learn(self, step: int, weight_indices: np.ndarray) -> None:
        ids = self._ids[step]
        self._choices[step] = weight_indices
        self.order_1.learn(ids)
        self.order_2.learn(ids)
        self._before_last, self._last = self._last, ids.astype(np.intp)

    def _refresh(self, step: int) -> None:
        """Rebuild weights and frequencies. Order 0 counts only the ids that both higher-order predictors missed."""
        ids = self._ids[self._counted : step].ravel()
        weight_indices = self._choices[self._counted : step].ravel()
        self._counted = step
        self._choice_counts += np.bincount(
            weight_indices, minlength=len(self._choice_counts)
        )
        use_order_0 = (
            weight_indices - weight_indices // _NUM_PREDICTORS * _NUM_PREDICTORS
            == _ORDER_0
        )
        self._id_counts += np.bincount(
            (ids + 1) * use_order_0, minlength=self._alphabet + 1
        )[1:]

        weights = _quantize_counts(
            self._choice_counts.reshape(_NUM_MIXERS, _NUM_PREDICTORS), _WEIGHT_BITS
        )
        self.weights = weights.ravel()
        self.weights_before = (
            weights.cumsum(axis=1) - weights
        ).ravel() << _FREQUENCY_BITS
        # Entry 0 represents a correct prediction, which takes its predictor's entire range.
        frequencies = _quantize_counts(self._id_counts, _FREQUENCY_BITS)
        self._frequencies = np.insert(frequencies, 0, 1 << _FREQUENCY_BITS)
        self._frequencies_before = np.insert(frequencies.cumsum() - frequencies, 0, 0)
        self._slot_ids = None


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row of counts to roughly proportional positive integers that sum to at most 2^bits."""
    smoothed_counts = 16 * counts + 1
    scale = (1 << bits) - counts.shape[-1]
    return (
        smoothed_counts * scale // smoothed_counts.sum(axis=-1, keepdims=True) + 1
    ).astype(np.uint64)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids in the range ``[0, MAX_ALPHABET)`` into a block."""
    ids = np.asarray(ids)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"ids must lie between 0 and {MAX_ALPHABET - 1}")
    num_steps, num_lanes = _block_shape(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, num_steps * num_lanes - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _ContextModel(ids_by_step, alphabet_size)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, _WORD_RANGE * _WORD_RANGE - 1, np.uint64)
    # Store the 32-bit words as uint64 so carries can accumulate in the high bits and be propagated on flush.
    words = np.zeros((num_steps + 2, num_lanes), np.uint64)
    word_counts = np.zeros(num_lanes, np.intp)
    for step, step_ids in enumerate(ids_by_step):
        mixer_offsets = model.predict(step)
        order_2_missed = step_ids != model.order_2.ids
        use_order_0 = order_2_missed & (step_ids != model.order_1.ids)
        weight_indices = mixer_offsets + (order_2_missed.view(np.uint8) + use_order_0)
        start, size = model.interval(weight_indices, use_order_0, step_ids)
        scale = width >> _WORD_BITS
        increment = scale * start
        low += increment
        width = scale * size
        carry_lanes = np.flatnonzero(low < increment)
        words[word_counts[carry_lanes] - 1, carry_lanes] += 1
        renorm_lanes = np.flatnonzero(width < _WORD_RANGE)
        words[word_counts[renorm_lanes], renorm_lanes] = low[renorm_lanes] >> _WORD_BITS
        word_counts[renorm_lanes] += 1
        low[renorm_lanes] <<= _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step, weight_indices)
    body = _HEADER.pack(len(ids), alphabet_size, _checksum(ids)) + _flush_encoder(
        words, word_counts, low
    )
    return _FRAME.pack(_MAGIC, zlib.crc32(body)) + body


def _flush_encoder(
    words: np.ndarray, word_counts: np.ndarray, low: np.ndarray
) -> bytes:
    """Append each lane's final coder state, propagate carries, and serialize the lane lengths and code words."""
    lanes = np.arange(len(word_counts))
    words[word_counts, lanes], words[word_counts + 1, lanes] = (
        low >> _WORD_BITS,
        low & (_WORD_RANGE - 1),
    )
    lengths = word_counts + 2
    words = words[: lengths.max(initial=0)]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    return (
        lengths.astype("<u2").tobytes()
        + words.astype("<u4").T[np.arange(len(words)) < lengths[:, None]].tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    body = memoryview(block)[_FRAME.size :]
    if len(body) < _HEADER.size or _FRAME.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    num_ids, alphabet_size, checksum = _HEADER.unpack_from(body)
    num_steps, num_lanes = _block_shape(num_ids)
    lengths = np.frombuffer(body, "<u2", num_lanes, _HEADER.size).astype(np.intp)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * num_lanes).astype(
        np.uint64
    )
    read_offsets = lengths.cumsum() - lengths + 2
    code = words[read_offsets - 2] << _WORD_BITS | words[read_offsets - 1]
    width = np.full(num_lanes, _WORD_RANGE * _WORD_RANGE - 1, np.uint64)
    ids_by_step = np.zeros((num_steps, num_lanes), np.int32)
    model = _ContextModel(ids_by_step, alphabet_size)
    for step, step_ids in enumerate(ids_by_step):
        mixer_offsets = model.predict(step)
        scale = width >> _WORD_BITS
        scaled_code = code // scale
        order_2_missed = scaled_code >= model.weights_before[1:].take(mixer_offsets)
        use_order_0 = scaled_code >= model.weights_before[_ORDER_0:].take(mixer_offsets)
        weight_indices = mixer_offsets + (order_2_missed.view(np.uint8) + use_order_0)
        offset_in_range = (
            scaled_code - model.weights_before.take(weight_indices)
        ).astype(np.uint32)
        slots = (
            offset_in_range // model.weights.take(weight_indices).astype(np.uint32)
        ).astype(np.uint64)
        predicted_ids = model.order_2.ids + order_2_missed * (
            model.order_1.ids - model.order_2.ids
        )
        step_ids[:] = predicted_ids + use_order_0 * (model.id_at(slots) - predicted_ids)
        start, size = model.interval(weight_indices, use_order_0, step_ids)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _WORD_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[read_offsets[renorm_lanes]]
        )
        read_offsets[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step, weight_indices)
    ids = ids_by_step.T.ravel()[:num_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return ``(num_steps, num_lanes)`` for a block of ``num_ids`` token ids."""
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return -(-num_ids // max(num_lanes, 1)), num_lanes


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))
