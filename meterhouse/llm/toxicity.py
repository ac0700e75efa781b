"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Per-coordinate learning rates let the model
learn rare toxic terms quickly while the weights of common words stabilize. L1 regularization leaves
most weights at exactly zero, and only nonzero weights are stored and broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.arrays import Words, distinct_pairs, combine_hashes, map_text_column
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.training import Examples, TrainingSchedule, Weights, fit_on_sample


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate rate is alpha / (beta + sqrt(sum(gradient**2))).

    Each update drops a `dropout` fraction of the features. Otherwise a single toxic term could
    account for a text's label, and co-occurring terms would never be learned.
    """

    alpha: float = 30.0
    beta: float = 0.01
    l1: float = 1.0
    l2: float = 0.0
    dropout: float = 0.5


SCHEDULE = TrainingSchedule(max_rows=15_000, steps=45_000, max_passes=30)
DEFAULT_FTRL_PARAMS = FtrlParams()
BUCKETS = 1 << 22

# Distance 1 produces bigrams; larger distances produce skip-grams.
PAIR_DISTANCES = (1, 2, 3)

# Pairs far outnumber words and mostly occur by chance, so they need more evidence to get a weight.
_PAIR_VALUE = 0.5
_BIAS_VALUE = 0.1


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    schedule: TrainingSchedule = SCHEDULE,
    ftrl: FtrlParams = DEFAULT_FTRL_PARAMS,
) -> Weights:
    """Train on the full text of at most `schedule.max_rows` labelled documents.

    See `fit_on_sample` for null and duplicate label handling. With no labels, the classifier scores
    every text 0.5. The model has at most `BUCKETS` weights, and typically a few thousand.
    """
    return fit_on_sample(documents, labels, partial(_fit_ftrl, ftrl), schedule)


def score_toxicity(documents: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of label 1.

    The score depends only on the full `text`, so duplicate texts get the same score. Case and
    punctuation are ignored. Null texts and texts with no words are scored from the bias alone.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)
    score = map_text_column(
        lambda texts: _predict_probabilities(texts, broadcast_weights.value),
        text_or_empty(),
        "double",
    )
    return documents.withColumn("score", score)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in COO format as (row index, bucket, value), sorted by row index.

    Unigrams hash to the lower half of the buckets and pairs to the upper half. Each value is
    sqrt(feature count / word count), which normalizes the vectors for text length.
    """
    words = Words.terms_of(texts)
    hashes = words.vocabulary_hashes()[words.ids]
    half = BUCKETS // 2
    row_indices = [words.owners]
    buckets = [hashes % half]
    for distance in PAIR_DISTANCES:
        pair_starts = words.followed_at(distance)
        row_indices.append(words.owners[pair_starts])
        buckets.append(
            half
            + combine_hashes(
                hashes[pair_starts], hashes[pair_starts + distance] + distance
            )
            % half
        )
    row_indices, buckets, counts = distinct_pairs(
        np.concatenate(row_indices), np.concatenate(buckets)
    )
    values = np.sqrt(counts / np.bincount(words.owners)[row_indices])
    return row_indices, buckets, np.where(buckets < half, values, _PAIR_VALUE * values)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def _predict_probabilities(texts: pa.Array, weights: Weights) -> np.ndarray:
    row_indices, buckets, values = _extract_features(texts)
    has_weight = np.isin(buckets, weights["buckets"], kind="table")
    contributions = (
        weights["values"][np.searchsorted(weights["buckets"], buckets[has_weight])]
        * values[has_weight]
    )
    return _sigmoid(
        weights["bias"]
        + np.bincount(row_indices[has_weight], contributions, len(texts))
    )


def _fit_ftrl(ftrl: FtrlParams, examples: Examples, _n_examples: int) -> Weights:
    """Fit weights with the paper's per-coordinate algorithm. The bias is the last coordinate."""

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -ftrl.l1, ftrl.l1) - z
        return soft_thresholded / ((ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2)

    all_z = np.zeros(BUCKETS + 1)
    all_n = np.zeros(BUCKETS + 1)
    rng = np.random.default_rng(0)
    for texts, labels in examples:
        row_indices, buckets, values = _extract_features(texts)
        keep_mask = rng.random(len(row_indices)) >= ftrl.dropout
        row_indices = row_indices[keep_mask]
        buckets = buckets[keep_mask]
        values = values[keep_mask] / (1 - ftrl.dropout)
        row_splits = np.searchsorted(row_indices, np.arange(1, len(texts)))
        for indices, x, label in zip(
            np.split(buckets, row_splits), np.split(values, row_splits), labels
        ):
            indices = np.append(indices, BUCKETS)
            x = np.append(x, _BIAS_VALUE)
            z, n = all_z[indices], all_n[indices]
            weights = compute_weights(z, n)
            gradient = (_sigmoid(np.sum(weights * x)) - label) * x
            all_n[indices] = updated_n = n + gradient**2
            all_z[indices] = (
                z + gradient - weights * (np.sqrt(updated_n) - np.sqrt(n)) / ftrl.alpha
            )

    nonzero_buckets = np.flatnonzero(np.abs(all_z[:BUCKETS]) > ftrl.l1)
    return {
        "buckets": nonzero_buckets.astype(np.int32),
        "values": compute_weights(
            all_z[nonzero_buckets], all_n[nonzero_buckets]
        ).astype(np.float32),
        "bias": _BIAS_VALUE * compute_weights(all_z[BUCKETS:], all_n[BUCKETS:]),
    }
