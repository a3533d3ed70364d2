"""A byte model of words by online logistic mixing of hashed-context bit predictors.

Every byte of a word is predicted bit by bit. Five predictors look at the last one to four bytes
and at the whole word so far; each reads, from a hashed table of fixed size, how often a
one followed its context. A mixer adds their votes in the logistic domain with weights that a gate selects
by how well the contexts are known, and an adaptive map refines the mixed probability. Contexts go
back to the space before the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits of table address for each predictor: last 1, 2, 3 and 4 bytes, and the word so far.
ADDRESS_BITS = (20, 20, 20, 21, 21)
OFFSETS = np.cumsum([0] + [1 << b for b in ADDRESS_BITS])
SLOTS = int(OFFSETS[-1])
INPUTS = len(ADDRESS_BITS) + 1
GATES = 16
BUCKETS = 33
#: Votes are kept in steps of a tenth.
STEP = 0.1
ODD = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Places:
    """The bytes of some words, with the hashes of each byte's contexts."""

    symbols: np.ndarray  # the byte to predict
    word: np.ndarray  # the word it belongs to
    hashes: np.ndarray  # a row for each predictor

    def bit(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Table slots of the b-th bit (a row for each predictor), and the bit."""
        node = (np.uint64(1) << np.uint64(b)) | (self.symbols >> np.uint64(8 - b))
        slots = np.empty(self.hashes.shape, np.int64)
        for i, bits in enumerate(ADDRESS_BITS):
            slots[i] = (((self.hashes[i] + node * SPREAD) * ODD) >> np.uint64(64 - bits)).astype(np.int64) + OFFSETS[i]
        return slots, ((self.symbols >> np.uint64(7 - b)) & np.uint64(1)).astype(np.int8)


def places(words: list[bytes]) -> Places:
    """Every word stands between two spaces; the first is known, all else is predicted."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(data)) - starts[word]
    # Hash of the word so far: a polynomial's running sum, brought to the same power for every word.
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), ODD)]))[:-1]
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), np.uint64(pow(int(ODD), -1, 1 << 64)))]))[:-1]
    running = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power)])
    predicted = np.flatnonzero(at > 0)
    w = word[predicted]
    hashes = np.empty((len(ADDRESS_BITS), len(predicted)), np.uint64)
    context = np.zeros(len(predicted), np.uint64)
    for k in range(1, len(ADDRESS_BITS)):
        byte = np.where(at[predicted] >= k, data[predicted - k] + np.uint64(1), np.uint64(0))
        context = context * np.uint64(257) + byte
        hashes[k - 1] = (context + np.uint64(k)) * SPREAD
    hashes[-1] = (running[predicted] - running[starts[w]]) * inverse[starts[w]]
    hashes ^= hashes >> np.uint64(32)
    return Places(data[predicted], w, hashes)


def count_contexts(words: list[bytes], totals: list[np.ndarray]) -> None:
    """Adds the words' bits to ``totals``: for each predictor, zeros and ones seen in each slot."""
    found = places(words)
    bits = [found.bit(b) for b in range(8)]
    for i, total in enumerate(totals):
        cells = np.concatenate([(slots[i] - OFFSETS[i]) * 2 + bit for slots, bit in bits])
        total += np.bincount(cells, minlength=len(total)).astype(total.dtype)


def votes_of(totals: np.ndarray) -> np.ndarray:
    """Each slot's vote and how well it is known (0 to 3) in one 16-bit number, from its zeros and ones in turn."""
    zeros, ones = totals[::2], totals[1::2]
    vote = np.clip(np.log((ones + 0.02) / (zeros + 0.02)) / STEP, -127, 127).round().astype(np.int16)
    return vote * 4 + np.digitize(zeros + ones, [0.5, 2.5, 20.5]).astype(np.int16)


class BitMixer:
    """The gated mixer and the adaptive map behind it."""

    def __init__(self, votes: np.ndarray, weights: np.ndarray | None = None, refined: np.ndarray | None = None):
        self.votes = votes
        self.weights = np.full((GATES, INPUTS), 0.25, np.float32) if weights is None else weights.astype(np.float32)
        steps = np.linspace(-12, 12, BUCKETS)
        self.refined = np.tile(1 / (1 + np.exp(-steps)), (GATES, 1)) if refined is None else refined

    def predict(self, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probability of a one, with the inputs, gate, mixed probability and bucket behind it."""
        read = self.votes[slots]
        inputs = np.empty((INPUTS, slots.shape[1]), np.float32)
        inputs[:-1] = (read >> 2) * np.float32(STEP)
        inputs[-1] = 0.3
        gate = (read[-1] & 3) * 4 + (read[-2] & 3)
        mixed = np.clip(np.einsum("ij,ji->i", self.weights[gate], inputs), -11.9, 11.9)
        place = (mixed + 12) * np.float32((BUCKETS - 1) / 24)
        low = place.astype(np.int64)
        part = place - low
        refined = self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part
        p = 1 / (1 + np.exp(-mixed))
        return (p + refined) / 2, inputs, gate, p, np.where(part < 0.5, low, low + 1)

    def learn(self, words: list[bytes], rate: float) -> None:
        """One online step over some words."""
        found = places(words)
        for b in range(8):
            slots, bit = found.bit(b)
            _, inputs, gate, p, bucket = self.predict(slots)
            seen = np.bincount(gate, minlength=GATES)
            error = bit - p
            for i in range(INPUTS):
                self.weights[:, i] += rate * np.bincount(gate, error * inputs[i], GATES) / np.maximum(seen, 1)
            cell = gate * BUCKETS + bucket
            n = np.bincount(cell, minlength=GATES * BUCKETS).reshape(GATES, BUCKETS)
            ones = np.bincount(cell, bit, GATES * BUCKETS).reshape(GATES, BUCKETS)
            step = n / (n + 2000)  # a cell moves towards what it saw, the further the more it saw
            self.refined += step * ((ones + self.refined) / (n + 1) - self.refined)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The base-10 log-probability of each word with its end."""
        out = np.zeros(len(words))
        for at in range(0, len(words), 4096):
            part = words[at:at + 4096]
            found = places(part)
            total = np.zeros(len(found.symbols))
            for b in range(8):
                slots, bit = found.bit(b)
                p = np.clip(self.predict(slots)[0], 1e-6, 1 - 1e-6)
                total += np.log10(np.where(bit == 1, p, 1 - p))
            out[at:at + 4096] = np.bincount(found.word, total, len(part))
        return out
