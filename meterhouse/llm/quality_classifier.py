"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. Each text is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities. The
embeddings and the softmax layer are both trained with stochastic gradient descent (SGD).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm.arrays import (
    Words,
    distinct_pairs,
    combine_hashes,
    map_text_column,
    concat_ranges,
)
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.training import Examples, TrainingSchedule, Weights, fit_on_sample

SCHEDULE = TrainingSchedule(max_rows=10_000, steps=20_000, max_passes=25)
BUCKETS = 1 << 18
DIMENSIONS = 8
LEARNING_RATE = 100.0

CHAR_GRAM_SIZES = range(2, 5)

# Mean pooling scales down the gradient of each embedding row, but not that of the output layer.
_OUTPUT_LEARNING_RATE = 0.001
_NUM_CLASSES = 2
_WORD_BOUNDARY = " "


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    schedule: TrainingSchedule = SCHEDULE,
    buckets: int = BUCKETS,
    dimensions: int = DIMENSIONS,
    learning_rate: float = LEARNING_RATE,
) -> Weights:
    """Train on the full text of at most `schedule.max_rows` labelled documents.

    See `fit_on_sample` for how null and duplicate labels are handled. With no labels, every text
    scores 0.5. The weights take `4 * buckets * dimensions` bytes regardless of corpus size.
    """
    train_fn = partial(_descend, buckets, dimensions, learning_rate)
    return fit_on_sample(documents, labels, train_fn, schedule)


def score_quality(documents: DataFrame, weights: Weights) -> DataFrame:
    """Add a `score` column with the probability of label 1, replacing any existing `score`.

    The score depends only on the full `text`, so duplicate texts get the same score. Null and blank
    texts map to the zero vector, so their score is determined by the bias alone.
    """
    # The output layer is linear, so applying it to each row before averaging gives the same logits.
    row_logits = weights["embeddings"] @ weights["output"]
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (row_logits, weights["bias"])
    )
    score = map_text_column(
        lambda texts: _predict_probabilities(texts, *broadcast_model.value),
        text_or_empty(),
        "double",
    )
    return documents.withColumn("score", score)


class _Features:
    """Embedding row indices for a batch of texts. Subwords are computed once per distinct word."""

    def __init__(self, texts: pa.Array, buckets: int):
        self.words = words = Words.of(pc.ascii_split_whitespace(texts))
        word_hashes = words.vocabulary_hashes()
        word_ids, ngram_hashes = _char_ngrams(words.vocabulary)
        self.subword_owners = np.concatenate([np.arange(len(word_hashes)), word_ids])
        self.subword_rows = (
            np.concatenate([word_hashes, ngram_hashes]) % buckets
        ).astype(np.int32)
        self.subword_counts = np.bincount(self.subword_owners)

        starts = words.followed_at(1)
        first = word_hashes[words.ids[starts]]
        second = word_hashes[words.ids[starts + 1]]
        # All repeated-word bigrams ("the the") share a row, so they generalise to unseen words.
        bigram_hashes = np.where(
            first == second, np.uint64(0), combine_hashes(first, second)
        )
        self.pair_owners = words.owners[starts]
        self.pair_rows = (bigram_hashes % buckets).astype(np.int32)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct embedding rows and their mean-pooling weights."""
        lengths = self.subword_counts[self.words.ids]
        starts = (np.cumsum(self.subword_counts) - self.subword_counts)[self.words.ids]
        rows_by_word = self.subword_rows[np.argsort(self.subword_owners, kind="stable")]
        text_ids, rows, counts = distinct_pairs(
            np.concatenate([np.repeat(self.words.owners, lengths), self.pair_owners]),
            np.concatenate(
                [rows_by_word[concat_ranges(starts, lengths)], self.pair_rows]
            ),
        )
        row_weights = (counts / np.bincount(text_ids, counts)[text_ids]).astype(
            np.float32
        )
        split_indices = np.searchsorted(text_ids, np.arange(1, self.words.n_texts))
        return list(
            zip(np.split(rows, split_indices), np.split(row_weights, split_indices))
        )

    def average(self, row_values: np.ndarray) -> np.ndarray:
        """Return the mean of `row_values` over each text's embedding rows."""
        word_sums = np.bincount(self.subword_owners, row_values[self.subword_rows])
        counts = self._per_text(self.subword_counts, None)
        return self._per_text(word_sums, row_values[self.pair_rows]) / np.maximum(
            counts, 1
        )

    def _per_text(
        self, word_values: np.ndarray, bigram_values: np.ndarray | None
    ) -> np.ndarray:
        words = self.words
        word_totals = np.bincount(words.owners, word_values[words.ids], words.n_texts)
        return word_totals + np.bincount(self.pair_owners, bigram_values, words.n_texts)


def _char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash of each character n-gram, padding words with boundary markers."""
    padded_words = "".join(
        f"{_WORD_BOUNDARY}{word}{_WORD_BOUNDARY}" for word in vocabulary.to_pylist()
    )
    chars = np.frombuffer(padded_words.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
    )
    hashes, ngrams = chars, []
    for size in range(2, CHAR_GRAM_SIZES.stop):
        hashes = combine_hashes(hashes[:-1], chars[size - 1 :])
        if size in CHAR_GRAM_SIZES:
            valid_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[size - 1 :]
            )
            ngrams.append((word_ids[valid_starts], hashes[valid_starts]))
    return tuple(map(np.concatenate, zip(*ngrams)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict_probabilities(
    texts: pa.Array, row_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    features = _Features(texts, len(row_logits))
    logits = np.column_stack([features.average(column) for column in row_logits.T])
    return _softmax(logits + bias)[:, 1]


def _descend(
    buckets: int,
    dimensions: int,
    learning_rate: float,
    examples: Examples,
    n_examples: int,
) -> Weights:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((buckets, dimensions), np.float32)
    random_matrix = np.random.default_rng(0).normal(size=(dimensions, _NUM_CLASSES))
    output = np.linalg.qr(random_matrix).Q.astype(np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    step = 0
    for texts, labels in examples:
        for (rows, row_weights), label in zip(_Features(texts, buckets).bags(), labels):
            rate = learning_rate * (1 - step / n_examples)
            vectors = embeddings.take(rows, axis=0)
            hidden = row_weights @ vectors
            error = _softmax(hidden @ output + bias) - np.float32([1 - label, label])
            embeddings[rows] = vectors - np.outer(row_weights, rate * (output @ error))
            output -= rate * _OUTPUT_LEARNING_RATE * np.outer(hidden, error)
            bias -= rate * _OUTPUT_LEARNING_RATE * error
            step += 1
    return {"embeddings": embeddings, "output": output, "bias": bias}
