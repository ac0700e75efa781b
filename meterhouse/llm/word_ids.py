"""Encode a corpus as blocks of word ids, for models that make multiple passes over it.

Ids start at 1 in descending frequency order, with 0 for out-of-vocabulary words. Common words thus
get small ids, and a word's count can be derived from its id without a join. The vocabulary is a
regular table, looked up once per distinct word in each block and never collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    xxhash64,
)

from meterhouse.llm.arrays import Words, concat_ranges, text_slices
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.packed import Batches, Columns, from_varints, to_varints
from meterhouse.llm.tables import working_tables, write_table
from meterhouse.operators.running import with_running_total
from meterhouse.sources.scratch import create_scratch_folder

# End-of-text token, also used as padding before the first word. Cannot collide with a real word.
BOUNDARY = " "

_BLOCK_BYTES = 4 << 20
# A word's global id is packed into one long with its index in the block-local vocabulary.
_LOCAL_INDEX_BITS = 28
_BLOCK_SCHEMA = "first long, doc_ids array<long>, learn array<boolean>, lengths array<long>, tokens binary"


@dataclass(frozen=True)
class EncodedCorpus:
    """A `vocabulary` (word, count, id) and the `blocks` of documents encoded with it."""

    vocabulary: DataFrame
    blocks: DataFrame


@dataclass(frozen=True)
class Block:
    """A batch of documents with consecutive, globally unique row `numbers`, and their token `ids`."""

    numbers: np.ndarray
    doc_ids: pa.Array
    learn: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def ngrams(self, order: int) -> Columns:
        """Return the n-gram of `order` ids ending at each token."""
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        return [
            np.where(positions >= lag, np.roll(self.ids, lag), self.ids[-1])
            for lag in reversed(range(order))
        ]

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, np.cumsum(self.lengths) - self.lengths)


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts: ids in (`last_ids[i - 1]`, `last_ids[i]`] have `counts[i]`.

    A corpus of N tokens has fewer than sqrt(2 N) distinct counts, which bounds the array sizes.
    """

    counts: np.ndarray
    last_ids: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        count_groups = (
            vocabulary.groupBy("count").agg(F.max("id").alias("last")).toArrow()
        )
        count_groups = count_groups.sort_by("last")
        return cls(
            *(np.append(0, count_groups[name].to_numpy()) for name in ("count", "last"))
        )

    @property
    def n_words(self) -> np.ndarray:
        """The number of distinct words for each entry in `counts`."""
        return np.diff(self.last_ids, prepend=0)

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_words)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.last_ids, ids)]


def encode(
    documents: DataFrame,
    learn: Column | None = None,
    vocabulary: DataFrame | None = None,
) -> EncodedCorpus:
    """Lowercase ASCII letters, split on ASCII whitespace, append an end token, and map words to ids.

    If no `vocabulary` is given, it is built from the documents where `learn` is true (all by
    default). Null text is treated as empty and produces only the end token.
    """
    spark = documents.sparkSession
    scratch_dir = create_scratch_folder(spark, "word-ids")
    input_df = documents.select(
        monotonically_increasing_id().alias("number"),
        col("doc_id").cast("long").alias("doc_id"),
        (lit(True) if learn is None else coalesce(learn, lit(False))).alias("learn"),
        text_or_empty().alias("text"),
    )
    with working_tables(spark, "split-texts") as materialize:
        tokenised_df = materialize(
            input_df.mapInArrow(
                _tokenise_blocks,
                f"{_BLOCK_SCHEMA}, words array<string>, counts array<long>",
            )
        )
        if vocabulary is None:
            counts_df = (
                tokenised_df.select(
                    inline(arrays_zip("words", "counts")).alias("word", "count")
                )
                .filter("count > 0")
                .groupBy("word")
                .agg(F.sum("count").alias("count"))
            )
            vocabulary = write_table(
                _assign_word_ids(materialize(counts_df)), f"{scratch_dir}/vocabulary"
            )
        id_mapping_df = materialize(
            tokenised_df.select("first", posexplode("words").alias("place", "word"))
            .join(vocabulary, "word")
            .groupBy("first")
            .agg(
                collect_list(shiftleft("id", _LOCAL_INDEX_BITS) + col("place")).alias(
                    "known"
                )
            )
        )
        blocks_df = tokenised_df.drop("words", "counts").join(
            id_mapping_df, "first", "left"
        )
        blocks_df = write_table(
            blocks_df.mapInArrow(_remap_to_global_ids, _BLOCK_SCHEMA),
            f"{scratch_dir}/blocks",
        )
    return EncodedCorpus(vocabulary, blocks_df)


def read_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for first_row_number, doc_ids, learn, lengths, tokens in zip(*batch.columns):
            yield Block(
                first_row_number.as_py() + np.arange(len(lengths)),
                doc_ids.values,
                learn.values.to_numpy(zero_copy_only=False),
                lengths.values.to_numpy(),
                from_varints(tokens.as_py()),
            )


def _assign_word_ids(counts_df: DataFrame) -> DataFrame:
    """Assign ids by descending count. Ties are salted to avoid skew: half of all words occur once."""
    n_partitions = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = col("count")
    # About 1 / c**2 of all words have count c.
    salt = pmod(xxhash64("word"), ceil(n_partitions / F.pow(count, 2)))
    words_df = counts_df.withColumns({"all": lit(0), "one": lit(1)})
    ranked_df = with_running_total(
        words_df, ["all"], "word", salt - count * n_partitions, "one"
    )
    return ranked_df.select("word", "count", col("running_total").alias("id"))


def _tokenise_blocks(batches: Batches) -> Batches:
    """Tokenise documents into blocks whose tokens are indices into a block-local vocabulary."""

    def to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in batches:
        for rows in (
            batch[row_slice] for row_slice in text_slices(batch["text"], _BLOCK_BYTES)
        ):
            words = Words.of(pc.ascii_split_whitespace(pc.ascii_lower(rows["text"])))
            boundary = pa.array([BOUNDARY], words.vocabulary.type)
            local_vocab = pa.concat_arrays([words.vocabulary, boundary])
            n_words = np.bincount(words.owners, minlength=len(rows))
            tokens = np.insert(
                words.ids.astype(np.int64), np.cumsum(n_words), len(local_vocab) - 1
            )
            train_mask = np.repeat(
                rows["learn"].to_numpy(zero_copy_only=False), n_words + 1
            )
            yield pa.record_batch(
                {
                    "first": rows["number"][:1],
                    "doc_ids": to_single_row(rows["doc_id"]),
                    "learn": to_single_row(rows["learn"]),
                    "lengths": to_single_row(n_words + 1),
                    "tokens": [to_varints(tokens)[0].tobytes()],
                    "words": to_single_row(local_vocab),
                    "counts": to_single_row(
                        np.bincount(tokens[train_mask], minlength=len(local_vocab))
                    ),
                }
            )


def _remap_to_global_ids(batches: Batches) -> Batches:
    for batch in batches:
        for block in (batch[row : row + 1] for row in range(len(batch))):
            token_indices = from_varints(block["tokens"][0].as_py())
            packed_ids = block["known"].flatten()
            local_to_global = np.zeros(token_indices.max() + 1, np.int64)
            global_ids, local_indices = np.divmod(
                packed_ids.to_numpy(), 1 << _LOCAL_INDEX_BITS
            )
            local_to_global[local_indices] = global_ids
            tokens = pa.array([to_varints(local_to_global[token_indices])[0].tobytes()])
            yield block.drop_columns(["tokens", "known"]).append_column(
                "tokens", tokens
            )
