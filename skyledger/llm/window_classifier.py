"""A text classifier that runs a recurrent network over every overlapping window, and its training.

A word enters the network as its own embedding beside the sum of those of its character n-grams, so that new forms
of a known stem are recognised. A text scores as high as its highest window. Labels belong to whole texts, so training
also follows the window that the network rates highest, for either label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    factorize,
    lengths_to_offsets,
    parent_indices,
    lookup_indices,
    concat_ranges,
    reduce_lists,
    sorted_unique,
)
from skyledger.llm.recurrent import Adam, Parameters, GruPass, init_parameters, sigmoid
from skyledger.llm.words import tokenize_alphanumeric

WINDOW_WORDS = 128
WINDOW_STRIDE = 96
NGRAM_BYTES = (4, 5, 6, 7, 8)

# The width of a word's embedding, and of that of its characters.
EMBEDDING_DIM = 4
HIDDEN_DIM = 8

TRAINING_STEPS = 400
TEXTS_PER_STEP = 32
LEARNING_RATE = 0.02
FEATURE_DROPOUT = 0.3
EMBEDDING_LEARNING_RATE = 50
EMBEDDING_DECAY = 0.01

# The chance that a text has label 1 though no window shows why. Allowing for it keeps such texts from teaching noise.
UNEXPLAINED = 0.1

# A step offers each text's highest window so far and this many others; all are rated again every so many steps.
CANDIDATE_WINDOWS = 3
RESCORE_INTERVAL_STEPS = 100

_WINDOW_BATCH_SIZE = 1024


def count_features(texts: pa.Array) -> pa.Table:
    """Every hashed word and n-gram as a ``feature``, with ``is_word`` and the number of ``texts`` that have it."""
    words = tokenize_alphanumeric(texts)
    spellings = words.spellings(NGRAM_BYTES)
    used = sorted_unique(parent_indices(words.counts) << 32 | spellings.codes)
    row, word = used >> 32, used & 0xFFFFFFFF
    codes, ngrams = factorize(spellings.ngrams)
    lengths = np.diff(spellings.ngram_offsets)[word]
    in_words = codes[concat_ranges(spellings.ngram_offsets[word], lengths)]
    ngram = sorted_unique(np.repeat(row, lengths) << 32 | in_words) & 0xFFFFFFFF
    return pa.table(
        {
            "feature": np.concatenate([spellings.hashes, ngrams]).view(np.int64),
            "is_word": np.repeat([True, False], [len(spellings.hashes), len(ngrams)]),
            "texts": np.concatenate([np.bincount(word), np.bincount(ngram)]),
        }
    )


class _Windows:
    """The windows of some texts, over their distinct words. A text without words has one empty window."""

    def __init__(self, texts: pa.Array, features: np.ndarray, is_word: np.ndarray):
        words = tokenize_alphanumeric(texts)
        spellings = words.spellings(NGRAM_BYTES)
        self.distinct = len(spellings.hashes)
        # Padding is a word of its own, without features.
        self._codes = np.append(spellings.codes, self.distinct)

        word = np.concatenate(
            [np.arange(self.distinct), parent_indices(np.diff(spellings.ngram_offsets))]
        )
        feature = lookup_indices(
            np.concatenate([spellings.hashes, spellings.ngrams]), features
        )
        known = np.flatnonzero(feature < len(features))
        self._feature = feature[known]
        # A word has two slots to sum embeddings in: one for itself and one for its n-grams.
        self._slot = word[known] + (self.distinct + 1) * is_word[self._feature]

        self.counts = (
            np.maximum(-(-(words.counts - WINDOW_WORDS) // WINDOW_STRIDE), 0) + 1
        )
        self.offsets, row = lengths_to_offsets(self.counts), parent_indices(self.counts)
        self._starts = (
            words.offsets[row] + concat_ranges(0, self.counts) * WINDOW_STRIDE
        )
        self._ends = words.offsets[row + 1]

    def word_inputs(self, embeddings: np.ndarray) -> np.ndarray:
        """The network's input for every distinct word, as columns."""
        sums = [
            np.bincount(self._slot, row[self._feature], 2 * (self.distinct + 1))
            for row in embeddings
        ]
        return np.array(sums, embeddings.dtype).reshape(2 * EMBEDDING_DIM, -1)

    def embedding_gradients(
        self, windows: np.ndarray, d_inputs: np.ndarray, features: int
    ) -> np.ndarray:
        words = self._words(windows).ravel()
        by_input = d_inputs.transpose(1, 0, 2).reshape(2 * EMBEDDING_DIM, -1)
        by_slot = np.array(
            [np.bincount(words, row, self.distinct + 1) for row in by_input]
        ).reshape(EMBEDDING_DIM, -1)
        return np.array(
            [np.bincount(self._feature, row[self._slot], features) for row in by_slot],
            d_inputs.dtype,
        )

    def run(
        self,
        parameters: Parameters,
        word_inputs: np.ndarray,
        windows: np.ndarray,
        learning: bool = False,
    ) -> GruPass:
        words = self._words(windows)
        return GruPass(
            parameters,
            word_inputs.take(words, axis=1).transpose(1, 0, 2),
            words < self.distinct,
            learning,
        )

    def all_logits(self, parameters: Parameters) -> np.ndarray:
        word_inputs = self.word_inputs(parameters["embeddings"])
        total = self.offsets[-1]
        chunks = np.array_split(np.arange(total), 1 + total // _WINDOW_BATCH_SIZE)
        return np.concatenate(
            [self.run(parameters, word_inputs, chunk).logits for chunk in chunks]
        )

    def _words(self, windows: np.ndarray) -> np.ndarray:
        positions = self._starts[windows] + np.arange(WINDOW_WORDS)[:, None]
        return self._codes[np.where(positions < self._ends[windows], positions, -1)]


@dataclass(frozen=True)
class WindowClassifier:
    features: np.ndarray
    is_word: np.ndarray
    parameters: Parameters

    def scores(self, texts: pa.Array) -> pa.Array:
        windows = _Windows(texts, self.features, self.is_word)
        highest = reduce_lists(
            np.maximum, windows.all_logits(self.parameters), windows.offsets
        )
        return pa.array(sigmoid(highest.astype(np.float64)))

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, vocabulary: pa.Table, seed: int = 0
    ) -> "WindowClassifier":
        """Train on equal numbers of both labels; without both, every text gets the smoothed share of label 1.

        Only the ``feature`` values of ``vocabulary`` get embeddings, which start out from their ``evidence``.
        """
        random = np.random.default_rng(seed)
        features = vocabulary["feature"].to_numpy().view(np.uint64)
        is_word = vocabulary["is_word"].to_numpy()
        parameters = init_parameters(2 * EMBEDDING_DIM, HIDDEN_DIM, random)
        parameters["embeddings"] = np.zeros((EMBEDDING_DIM, len(features)), np.float32)
        by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, by_label)):
            parameters["embeddings"][0] = vocabulary["evidence"].to_numpy()
            _train(parameters, _Windows(texts, features, is_word), by_label, random)
        else:
            parameters["bias"] += np.log(
                (len(by_label[1]) + 1) / (len(by_label[0]) + 1)
            )
        return cls(features, is_word, parameters)


def _train(
    parameters: Parameters,
    windows: _Windows,
    by_label: list[np.ndarray],
    random: np.random.Generator,
) -> None:
    optimiser = Adam(parameters)
    embeddings = parameters["embeddings"]
    labels = np.repeat(np.float32([0, 1]), TEXTS_PER_STEP // 2)
    for step in range(TRAINING_STEPS):
        if step % RESCORE_INTERVAL_STEPS == 0:
            highest = np.lexsort(
                (-windows.all_logits(parameters), parent_indices(windows.counts))
            )[windows.offsets[:-1]]
        rows = np.concatenate(
            [random.choice(texts, TEXTS_PER_STEP // 2) for texts in by_label]
        )
        kept = (random.random(embeddings.shape[1]) >= FEATURE_DROPOUT) / np.float32(
            1 - FEATURE_DROPOUT
        )
        word_inputs = windows.word_inputs(embeddings * kept)

        rivals = windows.offsets[rows] + random.integers(
            windows.counts[rows], size=(CANDIDATE_WINDOWS, len(rows))
        )
        offered = np.vstack([highest[rows], rivals])
        logits = windows.run(parameters, word_inputs, offered.ravel()).logits.reshape(
            offered.shape
        )
        chosen = offered[logits.argmax(axis=0), np.arange(len(rows))]

        result = windows.run(parameters, word_inputs, chosen, learning=True)
        chance = sigmoid(result.logits)
        explained = labels * chance / (chance + UNEXPLAINED * (1 - chance))
        gradients, d_inputs = result.gradients((chance - explained) / len(rows))
        rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        optimiser.step(gradients, rate)
        # Plain gradient descent moves a feature as often as it occurs, so rare ones cannot memorise their texts.
        d_embeddings = windows.embedding_gradients(chosen, d_inputs, len(kept)) * kept
        embeddings -= rate * (
            EMBEDDING_LEARNING_RATE * d_embeddings + EMBEDDING_DECAY * embeddings
        )
