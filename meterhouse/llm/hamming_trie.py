"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in node pairs. A pair is pruned as soon as the Hamming distance between its
prefixes exceeds the error budget.

If the full budget were available from the first bit, few pairs near the root would be pruned.
Instead, the bits are split into d + 1 blocks. For any two fingerprints within distance d, there is
a cyclic rotation in which the first j blocks contain fewer than j errors for every j (the
pigeonring principle of Qin and Xiao, 2018). One trie is therefore built for each of the d + 1
rotations, and the budget grows by one error per block. This introduces no false negatives.

Spark joins expand the top levels until each node pair is small, and tasks traverse the rest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    when,
)

from meterhouse.llm.arrays import bounded_slices
from meterhouse.llm.tables import scratch_table, skew_safe_join
from meterhouse.operators.frames import union_all

BITS = 64

# Node pairs with more fingerprints than this are split further before being assigned to a task.
MAX_FINGERPRINTS_PER_TASK = 1 << 16

_BITS_PER_SPLIT = 6
_PAIRS_PER_STEP = 1 << 16


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_task_size: int = MAX_FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return links (`a`, `b`) spanning the connected components of pairs within `max_distance` bits.

    The `fingerprint` values must be distinct. A task emits at most one link per fingerprint it
    holds, so a dense cluster is never expanded into all of its pairs.
    """
    if not 0 <= max_distance < BITS or max_task_size < 2:
        raise ValueError(
            "the distance must be 0 to 63, and a task must hold two fingerprints"
        )
    rotations = [
        BITS * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    keys = fingerprints.select(
        "fingerprint", explode(lit(rotations)).alias("turn")
    ).select("turn", _rotate_left(col("fingerprint"), col("turn")).alias("key"))
    pairs = union_all(list(_small_node_pairs(keys, max_distance, max_task_size)))
    links = pairs.mapInArrow(
        partial(_link_batches, max_distance), "turn int, a long, b long"
    )
    return links.select(
        *(_rotate_left(col(name), -col("turn")).alias(name) for name in "ab")
    )


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the first `depth` bits of two keys."""
    return max(0, depth * (max_distance + 1) - 1) // BITS


def _rotate_left(value: Column, bits: Column) -> Column:
    # The JVM takes shift counts modulo 64.
    wrapped = call_function("shiftrightunsigned", value, -bits)
    return call_function("shiftleft", value, bits).bitwiseOR(wrapped)


def _small_node_pairs(
    keys: DataFrame, max_distance: int, max_task_size: int
) -> Iterator[DataFrame]:
    """Yield the unpruned node pairs that fit in a task, with their keys, one level at a time."""
    depth = BITS // (max_distance + 1)
    keys = keys.withColumn("node", shiftrightunsigned("key", BITS - depth))
    roots = keys.groupBy("turn", "node").count()
    pairs = roots.selectExpr("turn", "node AS first", "node AS second", "count AS size")
    while True:
        pair_nodes = pairs.filter("size > 1").withColumn(
            "node", explode(array_distinct(array("first", "second")))
        )
        pair_nodes = scratch_table(pair_nodes, "trie-nodes")
        yield _with_keys(pair_nodes.filter(col("size") <= max_task_size), keys)

        oversized = pair_nodes.filter(col("size") > max_task_size)
        if oversized.isEmpty():
            return
        depth = min(BITS, depth + _BITS_PER_SPLIT)
        nodes = oversized.select("turn", "node").distinct()
        keys = skew_safe_join(keys, nodes, ["turn", "node"], col("key")).select(
            "turn",
            "key",
            col("node").alias("parent"),
            shiftrightunsigned("key", BITS - depth).alias("node"),
        )
        keys = scratch_table(keys, "trie-keys")
        pairs = _child_pairs(
            oversized.filter("node = first"), keys, error_budget(depth, max_distance)
        )


def _child_pairs(pairs: DataFrame, keys: DataFrame, budget: int) -> DataFrame:
    children = keys.groupBy("turn", "parent", "node").count()
    return (
        pairs.select("turn", "first", "second")
        .join(children.toDF("turn", "first", "a", "a_size"), ["turn", "first"])
        .join(children.toDF("turn", "second", "b", "b_size"), ["turn", "second"])
        .filter(f"a <= b AND bit_count(a ^ b) <= {budget}")
        .selectExpr(
            "turn", "a AS first", "b AS second", "a_size + IF(a = b, 0, b_size) AS size"
        )
    )


def _with_keys(pair_nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """Collect each pair's keys into `nodes`: one sorted array per node, or just one for a self-pair."""
    in_first = col("node") == col("first")
    node_keys = [collect_list(when(side, col("key"))) for side in (in_first, ~in_first)]
    return (
        skew_safe_join(keys, pair_nodes, ["turn", "node"], col("key"))
        .groupBy("turn", "first", "second")
        .agg(
            array(*map(sort_array, node_keys)).alias("nodes"), count("*").alias("size")
        )
        .select(
            "turn",
            "size",
            F.filter("nodes", lambda node: size(node) > 0).alias("nodes"),
        )
    )


def _link_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    budgets = np.array([error_budget(depth, max_distance) for depth in range(BITS + 1)])
    for batch in batches:
        for batch_slice in bounded_slices(
            batch["size"].to_numpy(), MAX_FINGERPRINTS_PER_TASK
        ):
            pairs = batch[batch_slice]
            nodes = pairs["nodes"].flatten()
            node_counts = pairs["nodes"].value_lengths().to_numpy()
            keys = nodes.flatten().to_numpy()
            ends = np.cumsum(node_counts)
            forest = _TrieForest(keys.view(np.uint64), nodes.value_lengths().to_numpy())
            labels = forest.connect(ends - node_counts, ends - 1, budgets)
            linked = np.flatnonzero(labels != np.arange(len(keys)))
            rotations = np.repeat(pairs["turn"].to_numpy(), pairs["size"].to_numpy())
            yield pa.record_batch(
                {
                    "turn": rotations[linked],
                    "a": keys[linked],
                    "b": keys[labels[linked]],
                }
            )


class _TrieForest:
    """Path-compressed binary tries over consecutive runs of sorted, distinct keys.

    Node i covers `keys[low[i]:high[i]]`, which share all but their last `open_bits[i]` bits.
    Its children are `child[i]` and `child[i] + 1`. The roots, one per run, are stored first.
    """

    def __init__(self, keys: np.ndarray, run_lengths: np.ndarray):
        diff_masks = keys ^ np.roll(keys, -1)
        for shift in (1, 2, 4, 8, 16, 32):
            diff_masks |= diff_masks >> shift
        # Each node splits between the adjacent keys with the most significant differing bit.
        splits = np.bitwise_count(diff_masks).astype(np.int64) << 32 | np.arange(
            1, len(keys) + 1
        )

        high = np.cumsum(run_lengths)
        low = high - run_lengths
        n_nodes = len(high)
        levels = []
        while len(low):
            is_internal = high - low > 1
            best_split = np.maximum.reduceat(
                splits, np.column_stack([low, high - 1]).ravel()
            )[::2]
            child = n_nodes + 2 * (np.cumsum(is_internal) - 1)
            levels.append(
                (
                    low,
                    high,
                    np.where(is_internal, best_split >> 32, 0).astype(np.uint8),
                    child,
                )
            )
            split_index = best_split[is_internal] & 0xFFFFFFFF
            low = np.column_stack([low[is_internal], split_index]).ravel()
            high = np.column_stack([split_index, high[is_internal]]).ravel()
            n_nodes += len(low)
        self.low, self.high, self.open_bits, self.child = map(
            np.concatenate, zip(*levels)
        )
        self.prefix = keys[self.low]
        self.n_keys = len(keys)

    def connect(
        self, first: np.ndarray, second: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Traverse these node pairs and label each key with the lowest key index in its component."""
        labels = np.arange(self.n_keys)
        node_labels = self._groups(labels)
        stack, links, n_links = [(first, second)], [], 0
        while stack:
            a, b = stack.pop()
            suffix_bits = np.maximum(self.open_bits[a], self.open_bits[b])
            distances = np.bitwise_count(
                (self.prefix[a] ^ self.prefix[b]) >> suffix_bits
            )
            is_connected = (node_labels[a] == node_labels[b]) & (node_labels[a] >= 0)
            is_candidate = (distances <= budgets[BITS - suffix_bits]) & ~is_connected
            is_leaf = is_candidate & (suffix_bits == 0)
            is_internal = is_candidate & (suffix_bits > 0)
            links.append((self.low[a[is_leaf]], self.low[b[is_leaf]]))
            n_links += np.count_nonzero(is_leaf)

            a, b = self._descend(a[is_internal], b[is_internal])
            for start in range(0, len(a), _PAIRS_PER_STEP):
                chunk = slice(start, start + _PAIRS_PER_STEP)
                stack.append((a[chunk], b[chunk]))
            if n_links >= self.n_keys or not stack:
                labels = _union_sets(labels, *map(np.concatenate, zip(*links)))
                node_labels = self._groups(labels)
                links = []
                n_links = 0
        return labels

    def _descend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand self-pairs into child pairs, and split the shallower node of all other pairs."""
        is_self_pair = a == b
        self_child = self.child[a[is_self_pair]]
        a = a[~is_self_pair]
        b = b[~is_self_pair]
        split_a = self.open_bits[a] >= self.open_bits[b]
        split_child = self.child[np.where(split_a, a, b)]
        other = np.where(split_a, b, a)
        return (
            np.concatenate(
                [self_child, self_child, self_child + 1, split_child, split_child + 1]
            ),
            np.concatenate([self_child, self_child + 1, self_child + 1, other, other]),
        )

    def _groups(self, labels: np.ndarray) -> np.ndarray:
        """Return the component label shared by all keys of each node, or -1 if they differ."""
        changes = np.cumsum(np.diff(labels, prepend=0) != 0)
        return np.where(
            changes[self.low] == changes[self.high - 1], labels[self.low], -1
        )


def _union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i] by vectorised union-find, labelling each by its minimum."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels
