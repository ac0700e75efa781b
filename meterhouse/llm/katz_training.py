"""Train a Katz backoff model whose n-gram tables are sharded by context.

The highest-order n-grams are counted once, then shuffled to the shards of each order in turn,
starting with bigrams. Each stage aggregates the counts for its order and attaches the probability
that the next order needs for its backoff weights. Rare n-grams are not pruned.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from meterhouse.llm import packed
from meterhouse.llm.arrays import run_starts
from meterhouse.llm.good_turing import (
    COUNT_CLASSES,
    ShardLayout,
    context_hashes,
    count_class,
    discounts,
    normalise_contexts,
    unigram_probabilities,
)
from meterhouse.llm.packed import Batches, Columns
from meterhouse.llm.tables import working_tables, write_table
from meterhouse.llm.training import load_weights, save_weights
from meterhouse.llm.word_ids import BOUNDARY, EncodedCorpus, WordCounts, read_blocks
from meterhouse.sources.parquet import write_parquet
from meterhouse.sources.scratch import create_scratch_folder

ORDER = 2
SHARD_TOKENS = 1 << 19

# Maximum number of hot contexts per order to split across shards. Any other context has at most
# 1 / MAX_HOT_CONTEXTS of the tokens. This only affects partitioning, never the probabilities.
MAX_HOT_CONTEXTS = 1 << 16


@dataclass(frozen=True)
class NgramLevel:
    """Per-order metadata for all tasks. `busy_sums` holds the arguments to `normalise_contexts`."""

    layout: ShardLayout
    discounts: np.ndarray
    busy_sums: np.ndarray

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[count_class(counts)]


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model with an `NgramLevel` and a packed table for each order from 2 up.

    Each table stores the n-gram's word ids, its count, its context's denominator, and the backoff
    weight (bit-cast to int64 and set in only one row per context).
    """

    vocabulary: DataFrame
    words: WordCounts
    levels: dict[int, NgramLevel]
    tables: dict[int, DataFrame]

    def save(self, folder: str) -> None:
        write_parquet(self.vocabulary, f"{folder}/vocabulary")
        spark = self.vocabulary.sparkSession
        for order, level in self.levels.items():
            write_parquet(self.tables[order], f"{folder}/{order}-grams")
            arrays = asdict(level)
            save_weights(
                spark, arrays.pop("layout") | arrays, f"{folder}/{order}-level"
            )
        save_weights(spark, {"orders": np.array(list(self.levels))}, f"{folder}/orders")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        levels, tables = {}, {}
        for order in load_weights(spark, f"{folder}/orders")["orders"].tolist():
            arrays = load_weights(spark, f"{folder}/{order}-level")
            layout = ShardLayout(
                int(arrays.pop("n_shards")), arrays.pop("busy"), arrays.pop("spreads")
            )
            levels[order] = NgramLevel(layout, **arrays)
            tables[order] = spark.read.parquet(f"{folder}/{order}-grams")
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(vocabulary, WordCounts.of(vocabulary), levels, tables)


def train_katz(
    corpus: EncodedCorpus, order: int = ORDER, shard_tokens: int = SHARD_TOKENS
) -> KatzModel:
    """Train on all documents flagged for training. Duplicate rows are counted each time."""
    if order < 2:
        raise ValueError("a backoff model has at least the order 2")
    spark = corpus.blocks.sparkSession
    word_counts = WordCounts.of(corpus.vocabulary)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(ceil(word_counts.n_tokens / shard_tokens), n_partitions)
    boundary_ids = [
        row.id for row in corpus.vocabulary.filter(col("word") == BOUNDARY).collect()
    ]
    # To limit skew, a context gets one shard for every quarter of an average shard it would fill.
    hot_threshold = ceil((word_counts.n_tokens + 1) / n_shards / 4)

    def build_layout(hashes: np.ndarray, counts: np.ndarray) -> ShardLayout:
        hashes, first_indices = np.unique(hashes, return_index=True)
        shard_counts = -(-counts[first_indices] // hot_threshold)
        return ShardLayout(
            n_shards, hashes[shard_counts > 1], shard_counts[shard_counts > 1]
        )

    top_word_ids = np.arange(1, min(word_counts.last_ids[-1], MAX_HOT_CONTEXTS) + 1)
    layout = build_layout(context_hashes([top_word_ids]), word_counts[top_word_ids])
    stage_input = corpus.blocks.mapInArrow(
        partial(_count_ngrams, order, layout), packed.schema(order + 2)
    )

    folder = create_scratch_folder(spark, "katz")
    levels = {}
    tables = {}
    with working_tables(spark, "ngram-counts") as materialise:
        for n in range(2, order + 1):
            stage = _Stage(
                order, n, word_counts, NgramLevel(layout, np.empty(0), np.empty(0))
            )
            counts = materialise(
                packed.map_shards(stage_input, order + 2, stage.merge, order + 3)
            )
            stage = stage.with_statistics(counts)
            table = packed.map_shards(counts, order + 3, stage.table, n + 3)
            levels[n], tables[n] = stage.level, write_table(
                table, f"{folder}/{n}-grams"
            )
            if n < order:
                start_ids = np.array(boundary_ids, np.int64)
                hashes, hot_counts = _find_hot_contexts(tables[n], n, hot_threshold)
                hashes = np.append(context_hashes([start_ids] * n), hashes)
                layout = build_layout(
                    hashes, np.append(word_counts[start_ids], hot_counts)
                )
                reshard = partial(stage.onward, layout)
                stage_input = packed.map_shards(counts, order + 3, reshard, order + 2)
    return KatzModel(corpus.vocabulary, word_counts, levels, tables)


def _count_ngrams(order: int, layout: ShardLayout, batches: Batches) -> Batches:
    """Pre-aggregate n-gram counts so that each distinct n-gram is shuffled once per block."""
    for block in read_blocks(batches):
        train_mask = np.repeat(block.learn, block.lengths)
        ngrams = [column[train_mask] for column in block.ngrams(order)]
        keys = packed.row_keys(ngrams)
        sort_order = np.argsort(keys)
        starts = run_starts(keys[sort_order])
        ngrams, counts = [c[sort_order[starts]] for c in ngrams], np.diff(
            starts, append=len(keys)
        )
        yield packed.pack(
            layout.shards(ngrams[-2:]), [*ngrams, counts, np.zeros_like(counts)]
        )


def _find_hot_contexts(
    table: DataFrame, n: int, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of the n-grams that will be the next order's hot contexts."""

    def filter_hot_ngrams(batches: Batches) -> Batches:
        for *ngrams, counts in packed.chunks(n + 1, batches):
            is_hot = counts > threshold
            hashes = context_hashes([column[is_hot] for column in ngrams])
            yield pa.record_batch({"hash": hashes, "count": counts[is_hot]})

    hot_contexts = table.mapInArrow(filter_hot_ngrams, "hash long, count long")
    hot_contexts = (
        hot_contexts.orderBy(desc("count"), "hash").limit(MAX_HOT_CONTEXTS).toArrow()
    )
    return hot_contexts["hash"].to_numpy(), hot_contexts["count"].to_numpy()


@dataclass(frozen=True)
class _Stage:
    """Per-shard training operations for order `n`.

    Each input row holds the word ids of a highest-order n-gram, its count, and the probability of
    its last word at order `n - 1`, bit-cast to int64. `merge` appends the count at order `n`, which
    is stored in the first row of each group sharing an `n`-word suffix and is 0 in the rest.
    """

    order: int
    n: int
    words: WordCounts
    level: NgramLevel

    def merge(self, rows: Columns) -> pa.RecordBatch:
        keys = packed.row_keys([*self._grams(rows), *rows[: self.order - self.n]])
        sort_order = np.argsort(keys)
        starts = run_starts(keys[sort_order])
        counts = np.add.reduceat(rows[-2][sort_order], starts)
        *ids, _, lower_order_bits = (column[sort_order[starts]] for column in rows)
        suffix_counts = np.zeros_like(counts)
        suffix_starts = run_starts(*self._grams(ids))
        suffix_counts[suffix_starts] = np.add.reduceat(counts, suffix_starts)
        return packed.pack(
            self._same_shard(ids), [*ids, counts, lower_order_bits, suffix_counts]
        )

    def with_statistics(self, counts: DataFrame) -> "_Stage":
        """Return a copy with the cross-shard statistics: discounts and hot-context sums."""
        count_of_counts = self._add_up(counts, self._count_classes, (1, COUNT_CLASSES))[
            0
        ]
        stage = replace(
            self, level=replace(self.level, discounts=discounts(count_of_counts))
        )
        sums = stage._add_up(
            counts, stage._busy_terms, (3, len(self.level.layout.busy))
        )
        return replace(stage, level=replace(stage.level, busy_sums=sums))

    def table(self, rows: Columns) -> pa.RecordBatch:
        entries = self._entries(rows)
        return packed.pack(self._same_shard(rows)[: len(entries[0])], entries)

    def onward(self, layout: ShardLayout, rows: Columns) -> pa.RecordBatch:
        *ngrams, counts, denominators, _ = self._entries(rows)
        _, entry_indices = packed.find_rows(ngrams, self._grams(rows))
        probabilities = (self.level.discounted(counts) / denominators)[entry_indices]
        shards = layout.shards(rows[self.order - self.n - 1 : self.order])
        return packed.pack(
            shards, [*rows[: self.order + 1], probabilities.view(np.int64)]
        )

    def _entries(self, rows: Columns) -> Columns:
        ngrams, terms = self._terms(rows)
        sort_order = np.argsort(packed.row_keys(ngrams), kind="stable")
        ngrams, terms = [column[sort_order] for column in ngrams], terms[:, sort_order]
        starts = run_starts(*ngrams[:-1])
        sums = np.add.reduceat(terms, starts, axis=1)
        is_hot, hot_indices = self.level.layout.find_busy(
            [column[starts] for column in ngrams[:-1]]
        )
        sums[:, is_hot] = self.level.busy_sums[:, hot_indices]

        backoffs = np.zeros(len(sort_order))
        denominators, backoffs[starts] = normalise_contexts(*sums)
        context_sizes = np.diff(starts, append=len(sort_order))
        denominators = np.repeat(denominators.astype(np.int64), context_sizes)
        return [
            *ngrams,
            terms[0].astype(np.int64),
            denominators,
            backoffs.view(np.int64),
        ]

    def _terms(self, rows: Columns) -> tuple[Columns, np.ndarray]:
        """Return the distinct n-grams and their contributions to the three per-context sums."""
        starts = np.flatnonzero(rows[-1])
        ngrams = [column[starts] for column in self._grams(rows)]
        counts = rows[-1][starts]
        if self.n == 2:
            lower_order_probs = unigram_probabilities(self.words, ngrams[-1])
        else:
            lower_order_probs = rows[-2][starts].view(np.float64)
        return ngrams, np.stack(
            [counts, self.level.discounted(counts), lower_order_probs]
        )

    def _count_classes(self, rows: Columns) -> tuple[np.ndarray, np.ndarray]:
        return count_class(rows[-1]), np.ones((1, len(rows[-1])))

    def _busy_terms(self, rows: Columns) -> tuple[np.ndarray, np.ndarray]:
        ngrams, terms = self._terms(rows)
        is_hot, hot_indices = self.level.layout.find_busy(ngrams[:-1])
        return hot_indices, terms[:, is_hot]

    def _add_up(
        self, counts: DataFrame, get_terms: Callable, shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum terms over all rows into a small array, at the column indices from `get_terms`."""
        sum_columns = [f"sum{row}" for row in range(shape[0])]

        def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
            for slots, terms in map(get_terms, packed.chunks(self.order + 3, batches)):
                used_slots = np.flatnonzero(np.bincount(slots))
                sums = [
                    np.bincount(slots, row)[used_slots].astype(float) for row in terms
                ]
                yield pa.record_batch([used_slots, *sums], ["slot", *sum_columns])

        schema = ", ".join(["slot long", *(f"{name} double" for name in sum_columns)])
        totals = (
            counts.mapInArrow(compute_partial_sums, schema)
            .groupBy("slot")
            .sum(*sum_columns)
            .toArrow()
        )
        slots, *sums = (column.to_numpy() for column in totals.columns)
        result = np.zeros(shape)
        result[:, slots] = sums
        return result

    def _grams(self, rows: Columns) -> Columns:
        return rows[self.order - self.n : self.order]

    def _same_shard(self, rows: Columns) -> np.ndarray:
        first_ngram = [column[:1] for column in self._grams(rows)]
        return np.repeat(self.level.layout.shards(first_ngram), len(rows[0]))
