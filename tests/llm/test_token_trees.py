"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.errors import MissingInput
from meterhouse.llm import queries
from meterhouse.llm.identifiers import find_identifiers
from meterhouse.llm.token_trees import (
    PRE_TOKEN_PATTERN,
    SegmentTree,
    Vocabulary,
    apply_edits,
    build_trees,
    edit_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)

REVISION_SCHEMA = "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>"

# Fragments whose pre-tokenisation depends on the adjacent text.
fragments = st.sampled_from(
    [*" \n\t \x1c'sl1.,é漢。_", "  ", "'ll", "'re", "the", "ing", "😀"]
)
texts = st.lists(fragments, max_size=60).map("".join)
edit_lists = st.lists(
    st.tuples(st.integers(-2, 90), st.integers(-2, 90), texts), max_size=5
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(spark)


@pytest.fixture(scope="module")
def count(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def edited(text, edits):
    result, offset = "", 0
    for start, end, replacement in sorted(edits):
        start = max(start, offset)
        result = result + text[offset:start] + replacement
        offset = max(start, end)
    return result + text[offset:]


@settings(max_examples=500, deadline=None)
@given(texts, st.lists(edit_lists, max_size=3), st.integers(1, 8))
def test_tree_counts_stay_exact_after_arbitrary_edits(
    count, text, edit_batches, leaf_chars
):
    tree = SegmentTree.of(text, count, leaf_chars)
    assert tree.tokens[1] == count(text)
    for edits in edit_batches:
        expected = edited(text, edits)
        text, _ = edit_text(text, tree, edits, count, leaf_chars)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            count(text),
        )
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[i] == sums[2 * i] + sums[2 * i + 1]
                for i in range(1, len(sums) // 2)
            )


def test_edge_case_token_counts_match_full_encoding(spark, vocabulary, count):
    input_texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    trees = collect_by_id(
        build_trees(
            with_conflicting_columns(make_documents(spark, input_texts)), vocabulary
        )
    )
    assert [trees[i].n_tokens for i in range(len(trees))] == list(
        map(count, input_texts)
    )


def test_editing_long_text_reencodes_only_nearby_characters(spark, vocabulary, count):
    text = prose(1, 20_000)
    trees_df = build_trees(make_documents(spark, [text, "left alone"]), vocabulary)
    for edits in ([(50_000, 50_010, "patched"), (7, 7, "x")], [(0, 3, "")]):
        revisions_df = spark.createDataFrame([(0, text, edits)], REVISION_SCHEMA)
        trees_df = apply_edits(trees_df, revisions_df, vocabulary)
        previous_text = text
        text = edited(text, edits)
        rows = collect_by_id(trees_df)
        assert rows[0].text == text and rows[0].n_encoded_chars < 1200
        assert (rows[0].n_tokens_before, rows[0].n_tokens) == (
            count(previous_text),
            count(text),
        )
        assert (rows[1].n_tokens, rows[1].n_edits, rows[1].text) == (2, 0, None)


def test_handles_duplicate_null_and_stale_revisions(spark, vocabulary):
    documents_df = make_documents(spark, ["a b", "a b", None, "kept"], [1, 1, None, 2])
    revisions = [
        (1, "a b", [(0, 2, None), (None, 1, "ignored")]),
        (1, "a b", [(0, 2, None), (3, 3, " c")]),
        (None, None, [(0, 0, "new")]),
        (2, "an older text", [(0, 2, "")]),
        (2, "kept", None),
    ]
    revisions = with_conflicting_columns(
        spark.createDataFrame(revisions, REVISION_SCHEMA)
    )
    result_df = apply_edits(
        build_trees(documents_df, vocabulary), revisions, vocabulary
    )
    rows = (
        result_df.orderBy("doc_id")
        .select("doc_id", "text", "n_edits", "n_tokens")
        .collect()
    )
    assert rows == [
        (None, "new", 1, 1),
        (1, "b c", 2, 2),
        (1, "b c", 2, 2),
        (2, None, 0, 1),
    ]


def test_handles_empty_input(spark, vocabulary):
    trees_df = build_trees(make_documents(spark, []), vocabulary)
    assert (
        apply_edits(
            trees_df, spark.createDataFrame([], REVISION_SCHEMA), vocabulary
        ).collect()
        == []
    )


def test_reading_vocabulary_raises_when_tokenizer_dir_is_unset(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInput):
        Vocabulary.read(spark)


def test_token_counts_query_matches_reference(spark, sample_dir, count):
    rows = collect_by_id(queries.token_counts(spark, sample_dir))
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(rows) == len(documents) and any(row.n_edits for row in rows.values())
    for document in documents:
        text = document["text"]
        redactions = [
            (start, end, f"[{kind.upper()}]")
            for kind, start, end in find_identifiers(text)
        ]
        expected = count(text), len(redactions), count(edited(text, redactions))
        assert rows[document["doc_id"]][1:4] == expected
