"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, xxhash64
from xxhash import xxh64_digest

from meterhouse.llm.arrays import map_text_column
from meterhouse.llm.columns import document_key, text_or_empty
from meterhouse.llm.components import connected_components
from meterhouse.llm.hamming_trie import spanning_links
from meterhouse.llm.tables import broadcast_if_small, scratch_table, skew_safe_join
from meterhouse.operators.ranking import first_per_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
    `shingle_words` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_text_column(partial(_fingerprints, shingle_words), text, "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. Null and empty texts have fingerprint 0 and are grouped like any other.
    Duplicate rows are preserved. A row with a null id still connects other rows; its
    `component_id` is null only if every id in its group is null. Other columns are ignored, and
    empty input produces an empty result.
    """
    grouped = _with_canonical_keys(documents, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a content
    hash, so the result does not depend on row order.
    """
    grouped = _with_canonical_keys(documents, shingle_words, max_distance)
    duplicate_keys = grouped.groupBy("key", expr("key = keeper AS is_keeper")).count()
    duplicate_keys = scratch_table(
        duplicate_keys.filter("count > 1 OR NOT is_keeper"), "copies"
    )

    rows = documents.select(struct("*").alias("row"), document_key().alias("key"))
    unique_rows = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    tied_canonical_keys = scratch_table(
        duplicate_keys.filter("is_keeper"), "repeated-keepers"
    )
    tied_rows = rows.join(broadcast_if_small(tied_canonical_keys), "key", "left_semi")
    deduplicated = first_per_key(
        tied_rows, ["key"], [xxhash64(col("row").cast("string"))]
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, its group's canonical (first) key."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    rows = scratch_table(
        documents.select(document_key().alias("key"), fingerprint), "fingerprints"
    )

    # Deduplicate fingerprints so the trie processes each once, however often a text repeats.
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    distinct = scratch_table(distinct, "distinct-fingerprints")
    roots = connected_components(spanning_links(distinct, max_distance))

    members = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    groups = groups.filter("n > 1").selectExpr("root", "first.key AS keeper")
    groups = scratch_table(groups, "groups")
    node_keys = skew_safe_join(roots, groups, ["root"], col("node")).select(
        "node", "keeper"
    )
    canonical_keys = scratch_table(
        groups.union(node_keys).toDF("fingerprint", "keeper"), "keepers"
    )
    grouped = skew_safe_join(rows, canonical_keys, ["fingerprint"], col("key"), "left")
    return grouped.withColumn("keeper", coalesce("keeper", "key"))


def _fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    digests = b"".join(_fingerprint(text, shingle_words) for text in encoded)
    return np.frombuffer(digests, ">i8").astype(np.int64)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    if not words:
        return bytes(8)
    normalised = b" ".join(words)
    starts = [0, *accumulate([len(word) + 1 for word in words])]
    shingles = zip(starts, starts[min(shingle_words, len(words)) :])
    digests = [
        xxh64_digest(normalised[start : end - 1], HASH_SEED) for start, end in shingles
    ]
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(digests) // 2).tobytes()
