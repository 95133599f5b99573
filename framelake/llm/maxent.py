"""A hashed maximum-entropy model of the next word, its softmax factored by word classes.

The most frequent words have symbols of their own, all others share one. A symbol's class is drawn first,
then the word within its class; both choices are softmaxes over sums of weights of the features

* the word before,
* the two words before, as a pair,
* the word before the last one, skipping the last,

whose rows of weights are found by hashing. Work is done in batches of distinct contexts: a context that
comes often is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = 32
MEMBERS = 32
WORDS = CLASSES * MEMBERS
OTHER = WORDS  # the symbol, and the last class, of all less frequent words
START = WORDS + 1
SYMBOLS = WORDS + 2
FEATURES = 3
CLASS_BITS = 13
MEMBER_BITS = 15
CLASS_SHAPE = (1 << CLASS_BITS, CLASSES + 1)
MEMBER_SHAPE = (1 << MEMBER_BITS, MEMBERS)
CLASS_WEIGHTS = CLASS_SHAPE[0] * CLASS_SHAPE[1]
WEIGHTS = CLASS_WEIGHTS + MEMBER_SHAPE[0] * MEMBER_SHAPE[1]
AT_ONCE = 1 << 15
NEVER = -1e4


def _bins(feature: int, contexts: np.ndarray, bits: int, classes: np.ndarray | int = 0) -> np.ndarray:
    """The row of weights of one feature in each context (for words of a class, if given)."""
    before, last = contexts // SYMBOLS, contexts % SYMBOLS
    value = (last, before, contexts + SYMBOLS)[feature]
    mixed = ((value * (CLASSES + 1) + classes) * FEATURES + feature).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _normalised(scores: np.ndarray) -> np.ndarray:
    """Logarithms of the probabilities in each row."""
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


@dataclass
class Model:
    """Weights of the classes' and the members' softmax: fixed ones from word counts, and hashed ones."""

    class_bias: np.ndarray
    member_bias: np.ndarray
    weights: np.ndarray  # a row for every feature

    @classmethod
    def of_counts(cls, counts: np.ndarray, others: int) -> "Model":
        """The model that knows nothing but how often each symbol occurs; unused symbols are impossible."""
        held = np.zeros(WORDS)
        held[: len(counts)] = counts + 1.0
        members = held.reshape(CLASSES, MEMBERS)
        with np.errstate(divide="ignore"):
            classes = np.log(np.append(members.sum(1), others + 1.0))
            members = np.log(members)
        return cls(
            np.maximum(classes, NEVER).astype(np.float32), np.maximum(members, NEVER).astype(np.float32),
            np.zeros((FEATURES, WEIGHTS), np.float32),
        )

    def class_logs(self, contexts: np.ndarray) -> np.ndarray:
        """Logarithms of the class probabilities in each context."""
        scores = np.repeat(self.class_bias[None], len(contexts), 0)
        for feature in range(FEATURES):
            scores += self.weights[feature, :CLASS_WEIGHTS].reshape(CLASS_SHAPE)[_bins(feature, contexts, CLASS_BITS)]
        return _normalised(scores)

    def member_logs(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Logarithms of the probabilities of a class's words in each context."""
        scores = self.member_bias[classes]
        for feature in range(FEATURES):
            table = self.weights[feature, CLASS_WEIGHTS:].reshape(MEMBER_SHAPE)
            scores += table[_bins(feature, contexts, MEMBER_BITS, classes)]
        return _normalised(scores)

    def log_probabilities(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The natural logarithm of each symbol's probability in its context."""
        classes = np.where(symbols < WORDS, symbols // MEMBERS, CLASSES)
        known, place = _distinct(contexts, SYMBOLS * SYMBOLS)
        out = np.empty(len(symbols), np.float32)
        class_logs = np.empty((len(known), CLASSES + 1), np.float32)
        for at in range(0, len(known), AT_ONCE):
            class_logs[at : at + AT_ONCE] = self.class_logs(known[at : at + AT_ONCE])
        out[:] = class_logs[place, classes]
        own = np.nonzero(symbols < WORDS)[0]
        pairs, place = _distinct(place[own] * CLASSES + classes[own], len(known) * CLASSES)
        member_logs = np.empty((len(pairs), MEMBERS), np.float32)
        for at in range(0, len(pairs), AT_ONCE):
            some = pairs[at : at + AT_ONCE]
            member_logs[at : at + AT_ONCE] = self.member_logs(known[some // CLASSES], some % CLASSES)
        out[own] += member_logs[place, symbols[own] % MEMBERS]
        return out

    def seen_and_expected(self, feature: int, contexts: np.ndarray, symbols: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each weight of a feature was active, and how often the model expects it to be.

        The difference is the gradient of the logarithm of the text's probability.
        """
        seen, expected = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
        classes = np.where(symbols < WORDS, symbols // MEMBERS, CLASSES)
        bins = _bins(feature, contexts, CLASS_BITS)
        seen[:CLASS_WEIGHTS] = np.bincount(bins * (CLASSES + 1) + classes, n, CLASS_WEIGHTS)
        known, place = np.unique(contexts, return_inverse=True)
        _expect(expected[:CLASS_WEIGHTS], CLASS_SHAPE, known, np.bincount(place, n), _bins(feature, known, CLASS_BITS), self.class_logs)

        own = symbols < WORDS
        contexts, symbols, classes, n = contexts[own], symbols[own], classes[own], n[own]
        bins = _bins(feature, contexts, MEMBER_BITS, classes)
        seen[CLASS_WEIGHTS:] = np.bincount(bins * MEMBERS + symbols % MEMBERS, n, WEIGHTS - CLASS_WEIGHTS)
        pairs, place = np.unique(contexts * CLASSES + classes, return_inverse=True)
        bins = _bins(feature, pairs // CLASSES, MEMBER_BITS, pairs % CLASSES)
        logs = lambda some: self.member_logs(some // CLASSES, some % CLASSES)
        _expect(expected[CLASS_WEIGHTS:], MEMBER_SHAPE, pairs, np.bincount(place, n), bins, logs)
        return seen, expected


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The different values below ``limit``, ascending, and the place of each value among them."""
    seen = np.zeros(limit, bool)
    seen[values] = True
    different = np.nonzero(seen)[0]
    places = np.zeros(limit, np.int32)
    places[different] = np.arange(len(different), dtype=np.int32)
    return different, places[values].astype(np.int64)


def _expect(out: np.ndarray, shape: tuple[int, int], cases: np.ndarray, n: np.ndarray, bins: np.ndarray, logs) -> None:
    """Add each case's probabilities, ``n`` times, to its row of weights."""
    columns = np.arange(shape[1])
    for at in range(0, len(cases), AT_ONCE):
        some = slice(at, at + AT_ONCE)
        share = np.exp(logs(cases[some])) * n[some, None]
        out += np.bincount((bins[some, None] * shape[1] + columns).ravel(), share.ravel(), len(out))


def step(seen: np.ndarray, expected: np.ndarray, smoothing: float = 2.0) -> np.ndarray:
    """The update of each weight: its gradient over the logarithmic mean of both counts.

    In every context one weight row of a feature is active, so this step never overshoots.
    """
    return np.log((seen + smoothing) / (expected + smoothing)).astype(np.float32)
