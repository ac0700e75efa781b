"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import isfinite, log10
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from meterhouse.llm import packed, queries
from meterhouse.llm.good_turing import discounts
from meterhouse.llm.katz_scoring import score_documents
from meterhouse.llm.katz_training import KatzModel, train_katz
from meterhouse.llm.word_ids import encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

END = b" "


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order):
                    self.after[ngram[start:-1]][ngram[-1]] += 1
        self.n = defaultdict(Counter)
        for context, next_word_counts in self.after.items():
            self.n[len(context)].update(next_word_counts.values())
        self.unknown = max(
            1, self.n[0][1] * (self.n[0][1] - 1) / (2 * self.n[0][2] + 2)
        )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def grams(self, text):
        padded = [END] * (self.order - 1) + tokens(text)
        return zip(*(padded[start:] for start in range(self.order)))

    def discounted(self, r, n):
        if r > 5 or not n[1] or 6 * n[6] == n[1]:
            return r
        cutoff_ratio = 6 * n[6] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_ratio) / (1 - cutoff_ratio)
        return r * factor if 0 < factor < 1 else r

    def seen(self, context):
        counts = self.after.get(context, {})
        discounted = {
            word: self.discounted(r, self.n[len(context)]) for word, r in counts.items()
        }
        total = sum(counts.values()) + (discounted == dict(counts))
        return {word: count / total for word, count in discounted.items()}

    def backoff(self, context):
        seen_probs = self.seen(context)
        unseen_mass = (
            1 - sum(self.p(word, context[1:]) for word in seen_probs) if context else 1
        )
        return (1 - sum(seen_probs.values())) / unseen_mass

    def p(self, word, context):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.p(word, context[1:]) if context else 1 / self.unknown
        )

    def score(self, text):
        return sum(log10(self.p(ngram[-1], ngram[:-1])) for ngram in self.grams(text))


def chained_text(seed):
    """Generate Markov chain text, skewed so that about a third of the words are "the"."""
    rng, words, word_id = random.Random(seed), [], 0
    for _ in range(rng.randint(20, 60)):
        word_id = (
            word_id + 1 if rng.random() < 0.6 else int(rng.paretovariate(0.4)) % 5000
        )
        words += [f"W{word_id}", "the"] if word_id % 2 else [f"W{word_id}"]
    return " ".join(words)


TEXTS = [*map(chained_text, range(300)), *EDGE_CASE_TEXTS[:-1], *[chained_text(1)] * 20]
TRAIN_FILTER = "doc_id % 5 != 0"


@pytest.fixture(scope="module")
def corpus(spark):
    return encode(
        with_conflicting_columns(make_documents(spark, TEXTS)), expr(TRAIN_FILTER)
    )


@pytest.fixture(scope="module")
def trigrams(corpus):
    return train_katz(corpus, order=3, shard_tokens=500)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_with_split_contexts_and_replicated_shards(
    corpus, order
):
    model = train_katz(corpus, order, shard_tokens=500)
    assert all(level.layout.spreads.max() > 1 for level in model.levels.values())
    scored = collect_by_id(score_documents(corpus, model, task_tokens=300))
    reference = ReferenceKatzModel(
        [text for i, text in enumerate(TEXTS) if i % 5], order
    )
    assert [scored[i].score for i in range(len(TEXTS))] == pytest.approx(
        [reference.score(text) for text in TEXTS], rel=1e-9
    )


def test_reference_probabilities_sum_to_one_in_seen_and_unseen_contexts():
    reference = ReferenceKatzModel(TEXTS, 3)
    for context in [(END, END), (b"w1", b"the"), (b"echo", b"echo"), (b"never", b"w2")]:
        known_mass = sum(reference.p(word, context) for word in reference.after[()])
        unknown_mass = reference.unknown * reference.p(b"unknown", context)
        assert known_mass + unknown_mass == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_mass():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35, 400.0])
    assert (count_of_counts * np.arange(8)) @ (
        1 - discounts(count_of_counts)
    ) == pytest.approx(1000)


def test_shard_size_skew_is_bounded(trigrams):
    sizes = [
        row[1] for row in trigrams.tables[2].groupBy("shard").sum("size").collect()
    ]
    assert max(sizes) < 3 * np.mean(sizes)


def test_reloaded_model_scores_new_documents_and_penalizes_reversed_text(
    spark, trigrams, tmp_path
):
    trigrams.save(str(tmp_path / "model"))
    model = KatzModel.load(spark, str(tmp_path / "model"))
    fluent = chained_text(1000)
    texts = [
        fluent,
        " ".join(reversed(fluent.split())),
        fluent,
        fluent,
        EDGE_CASE_TEXTS[-1],
    ]
    new_corpus = encode(
        make_documents(spark, texts, [0, 1, None, None, 2]), vocabulary=model.vocabulary
    )
    rows = score_documents(new_corpus, model).orderBy("doc_id").collect()
    reference = ReferenceKatzModel([text for i, text in enumerate(TEXTS) if i % 5], 3)
    assert [row.doc_id for row in rows] == [None, None, 0, 1, 2]
    expected = [reference.score(texts[i]) for i in (0, 0, 0, 1, 4)]
    assert [row.score for row in rows] == pytest.approx(expected)
    assert rows[2].score > rows[3].score


@pytest.mark.parametrize("texts", [[], ["nothing is learned", None]])
def test_empty_training_set_yields_zero_scores(spark, texts):
    corpus = encode(make_documents(spark, texts), lit(None).cast("boolean"))
    rows = score_documents(corpus, train_katz(corpus, order=3)).collect()
    assert [row.n_known for row in rows] == [0] * len(texts)
    assert all(row.score == 0 for row in rows)


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out = {
        d["doc_id"] for d in documents if crc32(str(d["doc_id"]).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [d["text"] for d in documents if d["doc_id"] not in held_out], 2
    )
    counts = reference.after[()]
    scored = collect_by_id(queries.katz_scores(spark, sample_dir))
    total = counts.total()
    assert len(scored) == len(documents)
    for document in documents:
        row, token_counts = scored[document["doc_id"]], [
            counts[t] for t in tokens(document["text"])
        ]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        baseline = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        assert row[5:] == pytest.approx((baseline, reference.score(document["text"])))
        assert isfinite(row.score)


@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_pack_unpack_round_trip_is_lossless(rows):
    shards, values = np.array(rows, np.int64).reshape(-1, 2).T
    records = packed.pack(shards, [shards, values])
    unpacked = packed.unpack(records, 2)
    assert sorted(zip(*unpacked)) == sorted(rows)
    assert list(np.repeat(records["shard"].to_numpy(), records["size"])) == list(
        unpacked[0]
    )


def test_find_rows_distinguishes_rows_too_wide_for_single_key():
    columns = [
        np.array([2**40, 2**40, 1]),
        np.array([2**41, 5, 5]),
        np.array([7, 2**39, 7]),
    ]
    found, indices = packed.find_rows(
        columns, [np.append(column[::-1], 7) for column in columns]
    )
    assert found.tolist() == [True, True, True, False] and indices.tolist() == [2, 1, 0]
