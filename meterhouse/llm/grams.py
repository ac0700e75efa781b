"""Hashes of a text's word n-grams as built-in array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, transform, xxhash64, zip_with

from meterhouse.llm.columns import let

_INDEX_MASK = (1 << 31) - 1


def ngram_hashes(words: Column, size: int) -> Column:
    """A hash for every `size` consecutive words. Fewer words give none."""
    return rolling_reduce(
        transform(words, lambda word: xxhash64(word)), size, _hash_pair
    )


def rolling_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """One value for every `width` neighbours, from those of two halves, which may overlap."""
    if width == 1:
        return values

    def join_halves(halves: Column) -> Column:
        size = greatest(F.size(halves) - width // 2, lit(0))
        return zip_with(
            F.slice(halves, 1, size), F.slice(halves, 1 + width // 2, size), combine
        )

    return let(rolling_reduce(values, (width + 1) // 2, combine), join_halves)


def pack_indexes(hashes: Column) -> Column:
    """Each hash with its index in the low bits, so that of equal hashes the leftmost is least."""
    return transform(
        hashes, lambda value, index: hash_part(value).bitwiseOR(index.cast("long"))
    )


def hash_part(indexed: Column) -> Column:
    return indexed.bitwiseAND(~_INDEX_MASK)


def unpack_index(indexed: Column) -> Column:
    return indexed.bitwiseAND(_INDEX_MASK).cast("int")


def _hash_pair(first: Column, second: Column) -> Column:
    return xxhash64(first, second)
