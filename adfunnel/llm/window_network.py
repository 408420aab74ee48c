"""A small network in numpy that predicts a word from the two words on either side.

Words are counted in a fixed number of cells. The network predicts a word's class: frequent words have
one of their own, the others share classes by frequency. A word's probability is that of its class times
its share of the class, so probabilities over all cells add up to 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

CELLS = 1 << 17
CLASSES = 192
SHARED_CLASSES = 32
CONTEXTS = 1024
HIDDEN = 24
#: Where the words that predict another stand, from it.
PLACES = (-2, -1, 1, 2)
_GAP = max(PLACES)
_STEP = 1024
_AT_ONCE = 1 << 10


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def word_cells(text: bytes | None) -> np.ndarray:
    words = split_words(text)
    return (np.fromiter(map(crc32, words), np.uint32, len(words)) & np.uint32(CELLS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """What each cell means; the last context stands for the edge of a text."""

    classes: np.ndarray
    contexts: np.ndarray
    log_share: np.ndarray
    log_prior: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        counts = counts + 1.0  # words never seen may still come
        order = np.argsort(-counts, kind="stable")
        own = CLASSES - SHARED_CLASSES
        classes = np.empty(CELLS, np.int16)
        classes[order[:own]] = np.arange(own)
        mass = np.cumsum(np.sqrt(counts[order[own:]]))
        classes[order[own:]] = own + np.minimum(mass / mass[-1] * SHARED_CLASSES, SHARED_CLASSES - 1).astype(np.int16)
        total = np.bincount(classes, counts, CLASSES)
        contexts = (np.arange(CELLS) % (CONTEXTS // 2) + CONTEXTS // 2 - 1).astype(np.int16)
        contexts[order[: CONTEXTS // 2 - 1]] = np.arange(CONTEXTS // 2 - 1)
        return cls(classes, contexts, np.log(counts / total[classes]).astype(np.float32), np.log(total / total.sum()).astype(np.float32))


@dataclass
class Network:
    """``embed`` has a row of hidden values per place and context."""

    embed: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        embed = rng.normal(scale=0.3, size=(len(PLACES), CONTEXTS, HIDDEN))
        out = rng.normal(scale=0.05, size=(HIDDEN, CLASSES))
        return cls(*(x.astype(np.float32) for x in (embed, np.zeros(HIDDEN), out, vocabulary.log_prior)))

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.hidden_bias, self.out, self.out_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def filled(self, values: np.ndarray) -> Network:
        ends = np.cumsum([p.size for p in self.parts()])[:-1]
        return Network(*(v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(values, ends), self.parts(), strict=True)))

    def _forward(self, contexts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and log-probabilities of all classes, for words at some places."""
        hidden = self.hidden_bias + sum(self.embed[k].take(contexts[at + p], axis=0) for k, p in enumerate(PLACES))
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.out + self.out_bias
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return hidden, scores


def laid_out(cells: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All texts' contexts in a row with edges between them, and the places where words stand."""
    edge = np.full(_GAP, CONTEXTS - 1, np.int16)
    contexts = np.concatenate([edge, *(x for c in cells for x in (vocabulary.contexts[c], edge))])
    sizes = np.array([len(c) for c in cells], np.int64)
    return contexts, np.arange(sizes.sum()) + np.repeat(_GAP * np.arange(1, len(cells) + 1), sizes)


def log_likelihoods(network: Network, vocabulary: Vocabulary, cells: list[np.ndarray]) -> np.ndarray:
    """For each text, the sum of its words' log-probabilities, each given the words around it."""
    contexts, places = laid_out(cells, vocabulary)
    if not len(places):
        return np.zeros(len(cells))
    words = np.concatenate(cells)
    each = vocabulary.log_share[words].astype(float)
    for at in range(0, len(words), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        scores = network._forward(contexts, places[part])[1]
        each[part] += scores[np.arange(len(scores)), vocabulary.classes[words[part]]]
    sums = np.concatenate([[0.0], np.cumsum(each)])
    ends = np.cumsum([len(c) for c in cells])
    return sums[ends] - sums[ends - np.array([len(c) for c in cells])]


class Trainer:
    """Descends the log-loss of masked words, with a step width per weight that shrinks as it moves."""

    def __init__(self, network: Network, vocabulary: Vocabulary, rate: float = 0.1) -> None:
        self.network, self.vocabulary, self.rate = network.filled(network.flat()), vocabulary, rate
        self.moved = [np.full(p.shape, 1e-4, np.float32) for p in network.parts()]
        self.seen = 0

    def learn(self, cells: list[np.ndarray], masked: float, rng: np.random.Generator, turn: int = 0) -> None:
        """Predict that share of the words, in random order; with equal ``rng``, the next turn takes the next share."""
        contexts, places = laid_out(cells, self.vocabulary)
        chosen = rng.permutation(np.flatnonzero((rng.random(len(places)) - turn * masked) % 1 < masked))
        classes = self.vocabulary.classes[np.concatenate(cells)[chosen]] if len(chosen) else chosen
        for at in range(0, len(chosen), _STEP):
            self._step(contexts, places[chosen[at : at + _STEP]], classes[at : at + _STEP])
        self.seen += len(chosen)

    def _step(self, contexts: np.ndarray, at: np.ndarray, classes: np.ndarray) -> None:
        net, n = self.network, len(at)
        hidden, scores = net._forward(contexts, at)
        off = np.exp(scores)
        off[np.arange(n), classes] -= 1
        off /= n
        below = (off @ net.out.T) * (1 - hidden**2)
        embed = np.zeros_like(net.embed)
        for k, p in enumerate(PLACES):
            seen = contexts[at + p]
            order = np.argsort(seen, kind="stable")
            found, first = np.unique(seen[order], return_index=True)
            embed[k, found] = np.add.reduceat(below[order], first, axis=0)
        for part, moved, slope in zip(net.parts(), self.moved, (embed, below.sum(0), hidden.T @ off, off.sum(0)), strict=True):
            moved += slope**2
            part -= self.rate * slope / np.sqrt(moved)
