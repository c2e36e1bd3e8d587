"""A window classifier over character and word inputs, learnt from labels of whole texts.

A word enters the network as the sum of the embeddings of the word itself and of its character
n-grams, so unseen spellings and inflections are still recognised. Every word and n-gram has a
trainable embedding, found by its hash. A text is as toxic as its worst window; training therefore
alternates between finding each text's worst windows and fitting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skylattice.llm.arrays import GOLDEN, Groups, offsets_of, pair_hashes, ranges
from skylattice.llm.gru import Adam, Weights, initial_weights, run_network, sigmoid
from skylattice.llm.words import Words, block_slices

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_GRAM_BYTES = (4, 5, 6, 7, 8)
_EMBEDDING, _HIDDEN = 8, 8
_BLOCK_BYTES = 2 * 2**20
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 4096
_PRIOR_TEXTS, _LEAST_LOG_ODDS = 3, 1.5
_INITIAL_SCALE = 0.05
# A word has many hashed rows, which all move with it, so each of them counts only this much.
_HASHED_SHARE = 0.1
_PASSAGE_WORDS = 5
_RANDOM_WINDOWS = 0.25
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class Training:
    """How to fit.

    Words and n-grams share ``hashed_rows`` embeddings. The ``context_words`` most common words get
    one to themselves, and so do at most ``features`` words and n-grams whose G statistic reaches
    ``significance``, which start out at their log odds. The worst windows are found anew for each
    of ``passes`` passes of ``steps`` batches, of which ``toxic_share`` is toxic. The learning
    ``rate`` and the ``dropout`` of features fall to zero; ``decay`` shrinks the embeddings.
    """

    hashed_rows: int = 2**14
    context_words: int = 128
    features: int = 1024
    significance: float = 12.0
    passes: int = 4
    steps: int = 50
    batch: int = 160
    toxic_share: float = 0.2
    rate: float = 0.02
    dropout: float = 0.3
    decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The weights of the network, whose ``embedding`` begins with the rows of ``vocabulary``."""

    vocabulary: pd.Index
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, plan: Training = Training()
    ) -> ToxicityModel:
        """Learn from whole texts labelled 0 or 1; without words of both kinds, all scores are 0."""
        worded = _Spelling(texts).words.counts > 0
        texts = texts.filter(worded)
        labels = labels[worded]
        chance = np.random.default_rng(plan.seed)
        odds = _vocabulary(texts, labels, plan)
        weights = initial_weights(_EMBEDDING, _HIDDEN, chance)
        weights["embedding"] = np.zeros(
            (len(odds) + plan.hashed_rows, _EMBEDDING), np.float32
        )
        weights["embedding"][: len(odds), 0] = _INITIAL_SCALE * odds
        if len(set(labels)) == 2:
            _train(
                weights,
                _Windows(texts, odds.index, plan.hashed_rows),
                labels,
                plan,
                chance,
            )
        else:
            weights["offset"][:] = -np.inf
        return cls(odds.index, weights)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of the worst of all windows of each text; 0 for a text without words."""
        scores = np.zeros(len(texts))
        hashed = len(self.weights["embedding"]) - len(self.vocabulary)
        for rows in block_slices(texts, _BLOCK_BYTES):
            windows = _Windows(texts[rows], self.vocabulary, hashed)
            np.maximum.at(
                scores[rows], windows.text_of, sigmoid(windows.logits(self.weights))
            )
        return scores


class _Spelling:
    """The lower-cased words of some texts, split at everything but letters and digits."""

    def __init__(self, texts: pa.Array):
        self.words = Words(pc.utf8_lower(texts), _LETTERS_ONLY)
        self.distinct = Groups(self.words.hashes())
        # The n-grams include the space on either side, which marks beginnings and endings.
        self._starts = self.distinct.any(self.words.starts) - 1
        self._sizes = self.distinct.any(self.words.stops) + 1 - self._starts

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct words' hashes, then their n-grams of each size, with how many each has."""
        yield np.ones_like(self._sizes), self.distinct.keys
        for size in _GRAM_BYTES:
            counts = self._grams(size)
            yield counts, self.words.load(ranges(self._starts, counts), size)

    def feature_counts(self) -> np.ndarray:
        """How many features each distinct word has in all."""
        return 1 + sum(map(self._grams, _GRAM_BYTES))

    def _grams(self, size: int) -> np.ndarray:
        return np.maximum(self._sizes - size + 1, 0)


class _Windows:
    """Overlapping windows that cover every word of some texts; the last ends with its text."""

    def __init__(self, texts: pa.Array, vocabulary: pd.Index, hashed_rows: int):
        spelling = _Spelling(texts)
        words = spelling.words
        self._numbers = spelling.distinct.of
        self._padding = len(spelling.distinct.keys)
        spare = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.counts = -(-spare // WINDOW_STRIDE) + (words.counts > 0)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        steps = np.minimum(ranges(0, self.counts) * WINDOW_STRIDE, spare[self.text_of])
        self._firsts = words.offsets[self.text_of] + steps
        self._limits = words.offsets[self.text_of + 1]
        # Each distinct word's rows of the embedding lie together; the padding has none.
        self._row_offsets = offsets_of(np.append(spelling.feature_counts(), 0))
        self._rows, filled = (
            np.empty(self._row_offsets[-1], np.int32),
            self._row_offsets[:-2],
        )
        for counts, features in spelling.features():
            own = vocabulary.get_indexer(features)
            hashed = ((features * GOLDEN >> 32) * hashed_rows >> 32).view(np.int64)
            self._rows[ranges(filled, counts)] = np.where(
                own >= 0, own, len(vocabulary) + hashed
            )
            filled = filled + counts
        self._shares = np.full(
            (len(vocabulary) + hashed_rows, 1), _HASHED_SHARE, np.float32
        )
        self._shares[: len(vocabulary)] = 1

    def worst(self, values: np.ndarray) -> np.ndarray:
        """For each text, which must have words, its window with the highest value."""
        return np.lexsort((values, self.text_of))[np.cumsum(self.counts) - 1]

    def strongest_input(self, weights: Weights) -> np.ndarray:
        """The largest first component among each window's words, to start training from."""
        return self._vectors(weights)[:, 0][self._words(slice(None))].max(axis=0)

    def logits(self, weights: Weights) -> np.ndarray:
        """The network's output for every window."""
        vectors = self._vectors(weights)
        logits = np.empty(len(self.text_of))
        for start in range(0, len(logits), _WINDOWS_AT_ONCE):
            part = slice(start, start + _WINDOWS_AT_ONCE)
            words = self._words(part)
            logits[part], _ = run_network(
                weights, vectors.take(words, 0), words != self._padding
            )
        return logits

    def gradients(
        self,
        weights: Weights,
        batch: np.ndarray,
        labels: np.ndarray,
        active: np.ndarray,
    ) -> Weights:
        """The gradient of the mean logistic loss of a batch, with only the ``active`` features."""
        words = self._words(batch)
        used = Groups(words.ravel())
        shares, (rows, places) = self._shares * active[:, None], self._rows_of(
            used.keys
        )
        vectors = _sum_rows(places, weights["embedding"] * shares, rows, len(used.keys))
        inputs = vectors[used.of.reshape(words.shape)]
        logits, backward = run_network(weights, inputs, words != self._padding)
        gradients, d_inputs = backward(
            (sigmoid(logits) - labels.astype(np.float32)) / len(labels)
        )
        d_vectors = _sum_rows(
            used.of, d_inputs.reshape(-1, _EMBEDDING), slice(None), len(vectors)
        )
        return gradients | {
            "embedding": _sum_rows(rows, d_vectors, places, len(active)) * shares
        }

    def _words(self, windows: np.ndarray | slice) -> np.ndarray:
        """Numbers of distinct words, as step x window; the number after the last is padding."""
        places = self._firsts[windows] + np.arange(WINDOW_WORDS)[:, None]
        inside = places < self._limits[windows]
        return np.where(inside, self._numbers.take(places, mode="clip"), self._padding)

    def _vectors(self, weights: Weights) -> np.ndarray:
        embedding = weights["embedding"] * self._shares
        parts = []
        for start in range(0, self._padding + 1, _WORDS_AT_ONCE):
            words = np.arange(start, min(start + _WORDS_AT_ONCE, self._padding + 1))
            rows, places = self._rows_of(words)
            parts.append(_sum_rows(places, embedding, rows, len(words)))
        return np.concatenate(parts)

    def _rows_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embedding's rows for some distinct words, and which of these each belongs to."""
        starts = self._row_offsets[words]
        sizes = self._row_offsets[words + 1] - starts
        rows = self._rows[ranges(starts, sizes)].astype(np.intp)
        return rows, np.repeat(np.arange(len(words)), sizes)


def _train(
    weights: Weights,
    windows: _Windows,
    labels: np.ndarray,
    plan: Training,
    chance: np.random.Generator,
) -> None:
    optimiser = Adam(weights)
    firsts = offsets_of(windows.counts)
    shares = (np.array([1 - plan.toxic_share, plan.toxic_share]) / np.bincount(labels))[
        labels
    ]
    worst = windows.worst(windows.strongest_input(weights))
    for step in range(plan.passes * plan.steps):
        if step and step % plan.steps == 0:
            # The noise lets a toxic text show other bad windows than the one learnt already.
            noise = chance.gumbel(size=len(windows.text_of)) * labels[windows.text_of]
            worst = windows.worst(windows.logits(weights) + noise)
        left = 1 - step / (plan.passes * plan.steps)
        texts = chance.choice(len(labels), plan.batch, p=shares)
        # Every window of a clean text is clean, so some of those are drawn at random.
        at_random = (labels[texts] == 0) & (chance.random(plan.batch) < _RANDOM_WINDOWS)
        anywhere = firsts[texts] + chance.integers(windows.counts[texts])
        batch = np.where(at_random, anywhere, worst[texts])
        active = chance.random(len(weights["embedding"])) >= plan.dropout * left
        gradients = windows.gradients(weights, batch, labels[texts], active)
        gradients["embedding"] += plan.decay * weights["embedding"]
        optimiser.step(gradients, plan.rate * left)


def _vocabulary(texts: pa.Array, labels: np.ndarray, plan: Training) -> pd.Series:
    """What toxic texts hold significantly more often, by its log odds, and common words at 0."""
    toxic = pd.concat(_holders(texts.filter(labels == 1)))
    clean_words, *clean_grams = _holders(texts.filter(labels == 0))
    clean = pd.concat([clean_words, *clean_grams])
    share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    clean = clean.reindex(toxic.index, fill_value=0)
    seen = np.array([toxic, clean])
    expected = np.outer([share, 1 - share], toxic + clean)
    g_statistic = 2 * (seen * np.log(np.maximum(seen, 1) / expected)).sum(axis=0)
    odds = np.log(toxic / (clean + _PRIOR_TEXTS) * (1 - share) / share)
    telling = (g_statistic >= plan.significance) & (odds > _LEAST_LOG_ODDS)
    common = 0.0 * clean_words.nlargest(plan.context_words)
    return odds[telling].nlargest(plan.features).add(common, fill_value=0)


def _holders(texts: pa.Array) -> Iterator[pd.Series]:
    """For words, then n-grams of each size: how many distinct words of each text have them."""
    spelling = _Spelling(texts)
    holders = _texts_per_word(spelling)
    for counts, features in spelling.features():
        equal = Groups(features)
        yield pd.Series(equal.sum(np.repeat(holders, counts)), equal.keys)


def _texts_per_word(spelling: _Spelling) -> np.ndarray:
    """A passage that texts share counts once, or the copies of one would make it significant."""
    offsets = spelling.words.offsets
    counts = spelling.words.counts
    owners = np.repeat(np.arange(len(counts)), counts)
    lengths = np.minimum(counts, _PASSAGE_WORDS)[owners]
    firsts = np.minimum(np.arange(len(owners)), offsets[owners + 1] - lengths)
    in_passage = pair_hashes(
        spelling.distinct.of, spelling.words.span_hashes(firsts, lengths)
    )
    held = pd.unique(
        (spelling.distinct.of << 32 | owners)[~pd.Index(in_passage).duplicated()]
    )
    return np.bincount(held >> 32, minlength=len(spelling.distinct.keys))


def _sum_rows(
    groups: np.ndarray, table: np.ndarray, rows: np.ndarray | slice, count: int
) -> np.ndarray:
    """The ``rows`` of ``table`` added up within each of ``count`` groups."""
    sums = [
        np.bincount(groups, column.astype(float)[rows], count) for column in table.T
    ]
    return np.stack(sums, axis=1).astype(np.float32)
