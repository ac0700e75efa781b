"""Score documents with a sharded Katz backoff model.

Each token is routed to the shard for its n-gram. If the n-gram is not in the model, the context's
backoff weight is applied and the lookup is retried, one word shorter, in the next lower-order table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, explode, lit, pmod, sequence, xxhash64

from meterhouse.llm import packed
from meterhouse.llm.arrays import run_starts
from meterhouse.llm.good_turing import normalise_contexts, unigram_probabilities
from meterhouse.llm.katz_training import SHARD_TOKENS, KatzModel, NgramLevel
from meterhouse.llm.packed import Batches, Columns
from meterhouse.llm.tables import broadcast_if_small, scratch_table
from meterhouse.llm.word_ids import EncodedCorpus, WordCounts, read_blocks

_DOCUMENT_SCHEMA = (
    "number long, doc_id long, n_tokens long, n_known long, base_score double"
)
_GROUP_KEYS = ["shard", "copy", "asks"]

# Log probabilities are stored as fixed-point multiples of this, so sums are order-independent.
_LOG_UNIT = 2.0**-32

# Number of consecutive documents whose terms are aggregated under one shuffle key.
_DOCUMENTS_PER_GROUP = 4096


def score_documents(
    corpus: EncodedCorpus, model: KatzModel, task_tokens: int = 4 * SHARD_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and `score` (log10 probability) for each input row.

    `base_score` is a baseline score from a unigram model with add-one smoothing. The corpus must
    be encoded with the model's vocabulary. A shard that receives more than `task_tokens` tokens is
    replicated, and the tokens are distributed across the replicas.

    Scores are always finite. A null or empty text is scored on its end token. Duplicate rows and
    null ids each produce a row, other columns are ignored, and empty input gives an empty result.
    A model trained on an empty corpus scores every document 0.
    """
    order = max(model.levels)
    tokens = _TokenSource(corpus.blocks, partial(_read_block_ngrams, order))
    terms = _log_probabilities(tokens, model, order, task_tokens)
    documents = corpus.blocks.mapInArrow(
        partial(_document_stats, model.words), _DOCUMENT_SCHEMA
    )
    partitioned_terms = terms.repartition("shard").sortWithinPartitions("shard")
    scores = partitioned_terms.mapInArrow(_add_up, "number long, score double")
    return documents.join(scores, "number").drop("number")


@dataclass(frozen=True)
class _TokenSource:
    """Rows that `read` decodes into columns of n-gram word ids and document numbers."""

    rows: DataFrame
    read: Callable[[Batches], Iterator[Columns]]

    def map(
        self, function: Callable[[Columns], pa.RecordBatch], schema: str
    ) -> DataFrame:
        read = self.read
        return self.rows.mapInArrow(
            lambda batches: map(function, read(batches)), schema
        )


def _log_probabilities(
    tokens: _TokenSource, model: KatzModel, n: int, task_tokens: int
) -> DataFrame:
    """Return packed (document, log value) terms that sum to log10 P(word | previous n - 1 words)."""
    level, words = model.levels[n], model.words
    colocated = _colocate_with_shards(tokens, model.tables[n], level, n, task_tokens)

    def compute_log_terms(batches: Batches) -> Batches:
        for (*ngrams, doc_numbers), seen, factors in _look_up_ngrams(level, n, batches):
            if n == 2:
                factors[~seen] *= unigram_probabilities(words, ngrams[-1][~seen])
            starts = run_starts(doc_numbers)
            sums = np.add.reduceat(
                np.rint(np.log10(factors) / _LOG_UNIT).astype(np.int64), starts
            )
            yield packed.pack(
                doc_numbers[starts] // _DOCUMENTS_PER_GROUP, [doc_numbers[starts], sums]
            )

    def back_off_unseen(batches: Batches) -> Batches:
        for queries, seen, _ in _look_up_ngrams(level, n, batches):
            columns = [column[~seen] for column in queries[1:]]
            yield packed.pack(np.zeros_like(columns[0]), columns)

    terms = colocated.mapInArrow(compute_log_terms, packed.schema(2))
    if n == 2:
        return terms
    unseen = scratch_table(
        colocated.mapInArrow(back_off_unseen, packed.schema(n)), "unseen-ngrams"
    )
    backoff_tokens = _TokenSource(unseen, partial(packed.chunks, n))
    return terms.union(_log_probabilities(backoff_tokens, model, n - 1, task_tokens))


def _colocate_with_shards(
    tokens: _TokenSource, table: DataFrame, level: NgramLevel, n: int, task_tokens: int
) -> DataFrame:
    """Co-partition each shard replica with the tokens that query it, sorting model rows first."""

    def count_by_shard(queries: Columns) -> pa.RecordBatch:
        shards, sizes = (
            pa.array(level.layout.shards(queries[:-1])).value_counts().flatten()
        )
        return pa.record_batch({"shard": shards, "size": sizes})

    def pack_by_shard(queries: Columns) -> pa.RecordBatch:
        return packed.pack(level.layout.shards(queries[:-1]), queries)

    shard_loads = tokens.map(count_by_shard, "shard long, size long").groupBy("shard")
    hot_shards = shard_loads.agg(
        ceil(F.sum("size") / task_tokens).alias("copies")
    ).filter("copies > 1")
    hot_shards = broadcast_if_small(scratch_table(hot_shards, "crowded-shards"))
    n_replicas = coalesce("copies", lit(1))
    model_rows = table.join(hot_shards, "shard", "left").select(
        *table.columns, explode(sequence(lit(0), n_replicas - 1)).alias("copy")
    )
    query_rows = tokens.map(pack_by_shard, packed.schema(n + 1)).join(
        hot_shards, "shard", "left"
    )
    query_rows = query_rows.withColumn(
        "copy", pmod(xxhash64(f"base{n}"), n_replicas)
    ).drop("copies")
    combined = model_rows.withColumn("asks", lit(0)).unionByName(
        query_rows.withColumn("asks", lit(1)), allowMissingColumns=True
    )
    return combined.repartition("shard", "copy").sortWithinPartitions(*_GROUP_KEYS)


def _look_up_ngrams(
    level: NgramLevel, n: int, batches: Batches
) -> Iterator[tuple[Columns, np.ndarray, np.ndarray]]:
    """Yield queries, a mask of seen n-grams, and their probabilities (backoff weights if unseen)."""
    hot_backoffs = normalise_contexts(*level.busy_sums)[1]
    shard_cache = {}
    for (shard, _, is_query), records in packed.group_sorted_batches(
        batches, _GROUP_KEYS
    ):
        if not is_query:
            shard_cache = {
                shard: packed.unpack(pa.concat_batches(list(records)), n + 3)
            }
            continue
        *ngrams, counts, denominators, backoffs = shard_cache.get(
            shard, [np.empty(0, np.int64)] * (n + 3)
        )
        backoff_indexes = np.flatnonzero(backoffs)
        contexts = [column[backoff_indexes] for column in ngrams[:-1]]
        for queries in packed.chunks(n + 1, records):
            seen, ngram_indexes = packed.find_rows(ngrams, queries[:-1])
            backoff_contexts = [column[~seen] for column in queries[:-2]]
            weights = np.ones(len(backoff_contexts[0]))
            is_known, context_indexes = packed.find_rows(contexts, backoff_contexts)
            weights[is_known] = backoffs[backoff_indexes[context_indexes]].view(
                np.float64
            )
            is_hot, context_indexes = level.layout.find_busy(backoff_contexts)
            weights[is_hot] = hot_backoffs[context_indexes]

            factors = np.empty(len(seen))
            factors[seen] = (
                level.discounted(counts[ngram_indexes]) / denominators[ngram_indexes]
            )
            factors[~seen] = weights
            yield queries, seen, factors


def _add_up(batches: Batches) -> Batches:
    for (group,), records in packed.group_sorted_batches(batches, ["shard"]):
        group_start = group * _DOCUMENTS_PER_GROUP
        totals, present = np.zeros((2, _DOCUMENTS_PER_GROUP), np.int64)
        for doc_numbers, terms in packed.chunks(2, records):
            np.add.at(totals, doc_numbers - group_start, terms)
            present[doc_numbers - group_start] = 1
        offsets = np.flatnonzero(present)
        yield pa.record_batch(
            {"number": group_start + offsets, "score": totals[offsets] * _LOG_UNIT}
        )


def _read_block_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for block in read_blocks(batches):
        yield [*block.ngrams(order), np.repeat(block.numbers, block.lengths)]


def _document_stats(words: WordCounts, batches: Batches) -> Batches:
    add_one_total = words.n_tokens + words.last_ids[-1] + 1
    for block in read_blocks(batches):
        counts = words[block.ids]
        yield pa.record_batch(
            {
                "number": block.numbers,
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": block.totals(np.sign(counts)),
                "base_score": block.totals(np.log10((counts + 1) / add_one_total)),
            }
        )
