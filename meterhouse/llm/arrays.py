"""NumPy and Arrow helpers for the work that happens inside a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

# Per-word arrays take some tens of times the text's size, so tasks work on this much at a time.
SLICE_BYTES = 1 << 20


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`. A larger item stands alone."""
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def map_text_column(
    function: Callable[[pa.Array], np.ndarray], text: Column, kind: str
) -> Column:
    """A column with one value for each text, which must not be null, computed slice by slice."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([function(texts[part]) for part in text_slices(texts)])
        )

    return arrow_udf(apply, kind)(text)


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order: word i is `vocabulary[ids[i]]`, in text `owners[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, split_texts: pa.ListArray) -> "Words":
        """From texts split at their separators. Empty pieces are no words."""
        pieces = split_texts.flatten()
        filled = pc.binary_length(pieces).to_numpy() > 0
        owners = np.repeat(
            np.arange(len(split_texts)), split_texts.value_lengths().to_numpy()
        )
        coded = pieces.filter(pa.array(filled)).dictionary_encode()
        return cls(
            coded.dictionary, coded.indices.to_numpy(), owners[filled], len(split_texts)
        )

    @classmethod
    def terms_of(cls, texts: pa.Array) -> "Words":
        """The runs of letters and digits in lower case. Only distinct words meet the pattern."""
        words = cls.of(pc.ascii_split_whitespace(texts))
        terms = cls.of(
            pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+")
        )
        counts = np.bincount(terms.owners, minlength=terms.n_texts)
        lengths = counts[words.ids]
        ids = terms.ids[concat_ranges((np.cumsum(counts) - counts)[words.ids], lengths)]
        return cls(terms.vocabulary, ids, np.repeat(words.owners, lengths), len(texts))

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh64_intdigest, spellings), np.uint64, len(spellings))

    def followed_at(self, distance: int) -> np.ndarray:
        """The positions of the words whose text goes on for at least `distance` more words."""
        return np.flatnonzero(self.owners[:-distance] == self.owners[distance:])


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two unsigned values that depends on their order (SplitMix64's finaliser)."""
    value = first * np.uint64(0x9E3779B97F4A7C15) + second
    value = (value ^ (value >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> 27)) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of numbers below 2**31, sorted, as (first, second, occurrences)."""
    pairs = np.sort(first.astype(np.int64) << 32 | second.astype(np.int64))
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of each length, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
