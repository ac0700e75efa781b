"""Good-Turing discounting and n-gram sharding for a Katz backoff model (Katz, 1987)."""

from dataclasses import dataclass

import numpy as np

from meterhouse.llm.arrays import combine_hashes
from meterhouse.llm.packed import Columns, find_rows
from meterhouse.llm.word_ids import WordCounts

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5

# One class per count from 0 to `MAX_DISCOUNTED` + 1, plus one for all higher counts.
COUNT_CLASSES = MAX_DISCOUNTED + 3


def discounts(n: np.ndarray) -> np.ndarray:
    """Return the discount factor per count class, where `n[r]` is the number of n-grams of count r.

    The factor defaults to 1 where the counts of counts are too sparse to give one between 0 and 1.
    """
    r = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1, 1]]
    )


def count_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, COUNT_CLASSES - 1)


def normalise_contexts(
    total: np.ndarray, discounted: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the denominator and backoff weight that make each context's probabilities sum to 1.

    `total` and `discounted` are the sums of the context's n-gram counts before and after
    discounting. `lower_mass` is the lower-order probability mass of those n-grams' last words. If
    nothing was discounted, a pseudocount of 1 is added so that no word has zero probability.
    """
    denominator = total + (discounted >= total)
    return denominator, (1 - discounted / denominator) / np.maximum(
        1 - lower_mass, np.finfo(float).eps
    )


def unigram_probabilities(words: WordCounts, ids: np.ndarray) -> np.ndarray:
    """Return unigram probabilities, the base case of the backoff recursion.

    Unknown words share the probability mass left by discounting, and their number is estimated
    following Chao (1987). Treated as a single token they would be the most probable word, and
    gibberish would outscore prose.
    """
    n = np.bincount(count_class(words.counts), words.n_words, COUNT_CLASSES)
    discounted = words.counts * discounts(n)[count_class(words.counts)]
    denominator, unknown_mass = normalise_contexts(
        words.n_tokens, discounted @ words.n_words, 0
    )
    n_unknown = max(1.0, n[1] * (n[1] - 1) / (2 * (n[2] + 1)))
    class_probabilities = np.append(
        unknown_mass / n_unknown, discounted[1:] / denominator
    )
    return class_probabilities[np.searchsorted(words.last_ids, ids)]


@dataclass(frozen=True)
class ShardLayout:
    """Hash-partitions n-grams into `n_shards` by context, so contexts can be normalised locally.

    `busy` holds the hashes of hot contexts, which are too frequent for one shard. Each is salted
    by last word across the number of shards given in `spreads`.
    """

    n_shards: int
    busy: np.ndarray
    spreads: np.ndarray

    def shards(self, ngrams: Columns) -> np.ndarray:
        hashes = context_hashes(ngrams[:-1])
        is_hot, hot_indexes = find_rows([self.busy], [hashes])
        hashes[is_hot] += (
            context_hashes([ngrams[-1][is_hot]]) % self.spreads[hot_indexes]
        )
        return hashes % self.n_shards

    def find_busy(self, contexts: Columns) -> tuple[np.ndarray, np.ndarray]:
        return find_rows([self.busy], [context_hashes(contexts)])


def context_hashes(contexts: Columns) -> np.ndarray:
    hashes = np.zeros(len(contexts[0]), np.uint64)
    for column in contexts:
        hashes = combine_hashes(hashes, column.view(np.uint64))
    return (hashes >> 2).view(np.int64)
