"""Incremental token counts that are updated after edits without re-encoding whole documents.

Byte-level BPE encodes each pre-token independently, so a text can be split at pre-token boundaries
and the chunk counts summed. Each document stores its chunk lengths and token counts in a segment
tree. An edit re-encodes only the affected chunks and updates the sums on their paths to the root.
"""

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    size,
    struct,
)

from meterhouse.errors import MissingInput
from meterhouse.llm.arrays import text_slices
from meterhouse.llm.columns import document_key, text_or_empty
from meterhouse.sources.filesystem import FileSystem

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Target leaf size in characters. Keeps a tree to a few percent of the size of its text.
LEAF_CHARS = 256

PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that hold regardless of wider context: the start of whitespace, and
# punctuation after a letter, which provides split points in scripts written without spaces.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)(?=[ \t-\r])|(?<=[^\W_])(?=[,.;:、。，])")

_ARROW_SUMS_TYPE = pa.list_(pa.int32())
_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` rank file, by default the one in the `TOKENIZER_DIR` directory."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise MissingInput("name a .tiktoken rank file or set TOKENIZER_DIR")
            path = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        lines = FileSystem(spark, path).read_text(path).splitlines()
        return cls(
            {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
        )


def build_trees(
    documents: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Build a sidecar table with each row's `doc_id`, `text_hash`, `n_tokens` and segment tree.

    Texts are encoded in full, and special token strings are treated as ordinary text. Null and
    empty texts have zero tokens. Duplicate rows and rows with a null id are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = _token_counter(broadcast_ranks.value)
        for batch in batches:
            for rows in (batch[row_slice] for row_slice in text_slices(batch["text"])):
                trees = [
                    SegmentTree.of(text, count_tokens, leaf_chars)
                    for text in rows["text"].tolist()
                ]
                key_cols = {name: rows[name] for name in ("doc_id", "text_hash")}
                yield pa.record_batch(key_cols | _tree_columns(trees))

    keyed_df = documents.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    schema = f"doc_id long, text_hash long, {_TREE_SCHEMA}"
    return keyed_df.select("key.*", "text").mapInArrow(build_partition, schema)


def apply_edits(
    trees: DataFrame,
    revisions: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits and return all rows of `trees` with `n_tokens_before`, `n_edits`, `n_encoded_chars`.

    `revisions` has `doc_id`, the `text` the tree was built from, and `edits`: an array of
    (`start`, `end`, `replacement`) with code point offsets into that text. The output `text` is the
    new text for edited rows and null otherwise. The result can be passed back in for further edits.

    Edits are applied in offset order and clamped to the text bounds and the end of the previous
    edit. A null replacement is a deletion, and edits with a null offset are ignored. Revisions with
    the same id and text are merged. Revisions whose id and text match no tree are ignored.
    """
    broadcast_ranks = trees.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = _token_counter(broadcast_ranks.value)
        for batch in batches:
            for rows in (batch[row_slice] for row_slice in text_slices(batch["text"])):
                results = [
                    _apply_row_edits(row, count_tokens, leaf_chars)
                    for row in rows.to_pylist()
                ]
                texts, n_encoded_chars, updated_trees = zip(*results)
                passthrough_cols = {
                    name: rows[name]
                    for name in ("doc_id", "n_tokens_before", "n_edits")
                }
                updated_cols = {
                    "text": pa.array(texts),
                    "n_encoded_chars": pa.array(n_encoded_chars),
                }
                yield pa.record_batch(
                    passthrough_cols | updated_cols | _tree_columns(updated_trees)
                )

    def has_offsets(edit):
        return edit["start"].isNotNull() & edit["end"].isNotNull()

    edits = array_distinct(flatten(collect_set(F.filter("edits", has_offsets))))
    merged_edits_df = (
        revisions.groupBy(document_key().alias("key"))
        .agg(F.min(text_or_empty()).alias("text"), edits.alias("edits"))
        .filter(size("edits") > 0)
    )
    keyed_df = trees.select(
        struct("doc_id", "text_hash").alias("key"),
        *("doc_id", "text_hash", "n_tokens", "char_sums", "token_sums"),
        col("n_tokens").alias("n_tokens_before"),
    )
    schema = "doc_id long, n_tokens_before long, n_edits long, text string, n_encoded_chars long"
    edited_df = (
        keyed_df.join(merged_edits_df, "key")
        .withColumn("n_edits", size("edits").cast("long"))
        .mapInArrow(edit_partition, f"{schema}, {_TREE_SCHEMA}")
        .withColumn("text_hash", document_key()["text_hash"])
    )
    unchanged_df = keyed_df.join(merged_edits_df, "key", "left_anti").drop("key")
    combined_df = unchanged_df.unionByName(edited_df, allowMissingColumns=True)
    return combined_df.fillna(0, ["n_edits", "n_encoded_chars"])


@dataclass
class SegmentTree:
    """Character and token count sums, stored in binary heap layout.

    Node 1 is the root, node i has children 2i and 2i + 1, and the second half of each list
    holds the leaves. Unused leaves are zero.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(
        cls, text: str, count_tokens: Callable[[str], int], leaf_chars: int
    ) -> "SegmentTree":
        chunks = _split_text(text, leaf_chars)
        return cls(
            _build_segment_tree(list(map(len, chunks))),
            _build_segment_tree(list(map(count_tokens, chunks))),
        )

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing the character at `offset`, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def region_around(self, start: int, end: int) -> tuple[range, int, int]:
        """Return the leaves affected by an edit, and their start and end offsets in the text.

        The region extends at least one character past the edit on each side, so both of its
        boundaries remain safe split points for any replacement.
        """
        first_leaf, region_start = self.leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self.leaf_at(max(min(end, self.chars[1] - 1), 0))
        return (
            range(first_leaf, last_leaf + 1),
            region_start,
            last_leaf_start + self.chars[last_leaf],
        )

    def rewrite(
        self,
        leaves: range,
        text: str,
        count_tokens: Callable[[str], int],
        leaf_chars: int,
    ):
        """Update a range of leaves with new text, adding leaves if it no longer fits."""
        fits = len(text) <= 4 * leaf_chars * len(leaves)
        chunks = _split_text(text, len(text) // len(leaves) + 1 if fits else leaf_chars)
        chunks += [""] * (len(leaves) - len(chunks))
        for sums, values in (
            (self.chars, map(len, chunks)),
            (self.tokens, map(count_tokens, chunks)),
        ):
            if len(chunks) > len(leaves):
                before = sums[len(sums) // 2 : leaves.start]
                after = sums[leaves.stop :]
                sums[:] = _build_segment_tree([*before, *values, *after])
                continue
            for node, value in zip(leaves, values):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2


def edit_text(
    text: str,
    tree: SegmentTree,
    edits: Iterable[tuple[int, int, str]],
    count_tokens: Callable[[str], int],
    leaf_chars: int,
) -> tuple[str, int]:
    """Apply edits, updating `tree` in place. Return the new text and re-encoded character count."""
    regions: list[_EditRegion] = []
    cursor = 0
    for start, end, replacement in sorted(edits):
        start = min(max(start, cursor), len(text))
        end = min(max(end, start), len(text))
        leaves, region_start, region_end = tree.region_around(start, end)
        if regions and leaves.start < regions[-1].leaves.stop:
            previous = regions.pop()
            leaves = range(previous.leaves.start, leaves.stop)
            region_start = previous.start
            parts = previous.parts
            parts[-1] = text[cursor:start]
        else:
            parts = [text[region_start:start]]
        parts += replacement, text[end:region_end]
        regions.append(_EditRegion(leaves, region_start, region_end, parts))
        cursor = end

    # Process right to left so that inserted leaves do not shift the remaining regions.
    reversed_parts = []
    n_encoded_chars = 0
    cursor = len(text)
    n_leaves = len(tree.chars) // 2
    for region in reversed(regions):
        new_text = "".join(region.parts)
        shift = len(tree.chars) // 2 - n_leaves
        leaves = range(region.leaves.start + shift, region.leaves.stop + shift)
        tree.rewrite(leaves, new_text, count_tokens, leaf_chars)
        reversed_parts += text[region.end : cursor], new_text
        n_encoded_chars = n_encoded_chars + len(new_text)
        cursor = region.start
    return text[:cursor] + "".join(reversed(reversed_parts)), n_encoded_chars


def _apply_row_edits(
    row: dict, count_tokens: Callable[[str], int], leaf_chars: int
) -> tuple:
    tree = SegmentTree(row["char_sums"], row["token_sums"])
    edits = (
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in row["edits"]
    )
    return *edit_text(row["text"], tree, edits, count_tokens, leaf_chars), tree


@dataclass
class _EditRegion:
    """A range of edited leaves, its span in the original text, and the parts of its new text."""

    leaves: range
    start: int
    end: int
    parts: list[str]


def _split_text(text: str, min_chars: int) -> list[str]:
    chunks, start = [], 0
    while start + min_chars < len(text) and (
        boundary := _SAFE_SPLIT_PATTERN.search(text, start + min_chars)
    ):
        chunks.append(text[start : boundary.start()])
        start = boundary.start()
    return [*chunks, text[start:]]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding(
        "own", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], _ARROW_SUMS_TYPE),
        "token_sums": pa.array([tree.tokens for tree in trees], _ARROW_SUMS_TYPE),
    }
