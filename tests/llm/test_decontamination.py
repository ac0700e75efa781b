"""Test that winnowing finds exactly the same matches as brute-force n-gram comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from meterhouse import crosscheck
from meterhouse.llm import queries
from meterhouse.llm.columns import let
from meterhouse.llm.decontamination import (
    drop_contaminated,
    measure_contamination,
    find_shared_passages,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.trips import make_df

QUESTION = " ".join(f"q{number}" for number in range(13))


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, window_size):
    doc_words = words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        length = min(window_size, len(item))
        windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
        for start in range(len(doc_words) - length + 1):
            if length and tuple(doc_words[start : start + length]) in windows:
                hits.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return (
        len(doc_words),
        len(hits),
        sorted(matched_ids),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


@pytest.mark.parametrize("size", [13, 4])
def test_matches_brute_force_on_small_vocabulary_with_ties(spark, either_join, size):
    rng = random.Random(size)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbÉé") + rng.choice(" _.\n") for _ in range(n_words)
        )

    items = [(n, make_text(n)) for n in range(5, 30)] + [
        (1, "One"),
        (2, "two-words"),
        (3, "b " * 20),
    ]
    items += [(100, None), (101, "?!"), (3, "echo " * 13), items[10], (102, "STRAßE")]
    texts = [
        make_text(40) + item[rng.randrange(6) :] + make_text(n % 3)
        for n, item in items[:28]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(item for _, item in items),
        *map(make_text, range(60)),
    ]
    result = measure_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), size
    )
    rows = collect_by_id(result)
    assert [rows[i][1:] for i in range(len(texts))] == [
        reference_contamination(t, items, size) for t in texts
    ]


def test_contamination_requires_5_percent_overlap_and_13_word_match(spark):
    texts = [f"{prose(1, 247)} {QUESTION}", f"{prose(1, 248)} {QUESTION}", QUESTION[3:]]
    clean_df = drop_contaminated(
        make_documents(spark, texts), make_benchmark(spark, [(None, QUESTION)])
    )
    assert sorted(collect_by_id(clean_df)) == [1, 2]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark, either_join):
    texts = [QUESTION, QUESTION, "clean", QUESTION, "clean", "clean", None]
    df = with_conflicting_columns(
        make_documents(spark, texts, [1, 1, 1, None, None, None, 2])
    )
    benchmark = with_conflicting_columns(make_benchmark(spark, [(7, QUESTION)]))
    assert_same_rows(drop_contaminated(df, benchmark), df.filter("n_chars < 9"))
    hit_counts = sorted(
        row.n_hit for row in measure_contamination(df, benchmark).collect()
    )
    assert hit_counts == [0, 0, 0, 0, 13, 13, 13]


def test_matches_extend_to_full_passages_and_preserve_original_text(spark, either_join):
    answer = prose(7, 40)
    upper_question = QUESTION.upper().replace(" ", ",\n")
    document = f"... 😀 {upper_question}: {answer}! {EDGE_CASE_TEXTS[-1]} ({QUESTION})"
    texts = [document, document, QUESTION, QUESTION[3:], *EDGE_CASE_TEXTS]
    df = with_conflicting_columns(
        make_documents(spark, texts, [1, 1, None, *range(2, 99)])
    )
    passages = find_shared_passages(
        df, make_benchmark(spark, [(7, QUESTION), (10, answer)])
    ).collect()

    def make_passage(doc_id, text, excerpt, item_ids):
        start = text.index(excerpt)
        return (
            doc_id,
            start,
            start + len(excerpt),
            len(words(excerpt)),
            excerpt,
            item_ids,
        )

    assert sorted(passages, key=lambda row: row.start) == [
        make_passage(None, QUESTION, QUESTION, ["7"]),
        make_passage(1, document, f"{upper_question}: {answer}", ["10", "7"]),
        make_passage(1, document, QUESTION, ["7"]),
    ]
    assert find_shared_passages(df, make_benchmark(spark, [])).collect() == []


def test_passage_word_counts_sum_to_hit_counts_on_sample_corpus(spark, sample_dir):
    tables = [
        spark.read.parquet(f"{sample_dir}/{n}.parquet")
        for n in ("documents", "benchmark")
    ]
    totals_df = (
        find_shared_passages(*tables)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_hit"))
    )
    expected_df = (
        measure_contamination(*tables).filter("n_hit > 0").select("doc_id", "n_hit")
    )
    assert_same_rows(totals_df, expected_df)


def test_handles_empty_tables(spark):
    documents = make_documents(spark, [QUESTION])
    empty_df = make_documents(spark, [])
    assert measure_contamination(documents, make_benchmark(spark, [])).collect() == [
        (0, 13, 0, [], False)
    ]
    assert (
        measure_contamination(
            empty_df, make_benchmark(spark, [(1, QUESTION)])
        ).collect()
        == []
    )


def test_winnowing_selects_quarter_of_k_grams_and_covers_every_window(spark):
    fingerprints = let(split("text", " "), lambda tokens: winnow(tokens, 13))
    positions = (
        make_documents(spark, [prose(1, 5000)])
        .select(fingerprints["position"])
        .first()[0]
    )
    assert len(positions) == pytest.approx(5000 / 4, rel=0.1)
    assert (
        max(current - previous for previous, current in zip([0, *positions], positions))
        <= 7
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, crosscheck.sql("benchmark_contamination"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
