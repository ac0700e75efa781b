"""Tests that raking satisfies all margins jointly and sampling follows the probabilities."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from meterhouse.llm import mixing, queries
from meterhouse.llm.mixing import Margin, calibrate, sample_mixture, default_margins
from meterhouse.llm.raking import rake
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.trips import make_df

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.55, "de": 0.45},
    "topic": {"law": 0.5, "art": 0.5},
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a skewed corpus in which web documents hold most tokens and are mostly English."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = "en" if rng.random() < (0.9 if source == "web" else 0.5) else "de"
        topic = "law" if rng.random() < (0.3 if lang == "en" else 0.6) else "art"
        rows.append((doc_id, "w " * rng.randint(1, 20), source, lang, topic))
    schema = "doc_id bigint, text string, source string, lang string, topic string"
    return make_df(spark, schema, rows)


def make_margins(targets: dict) -> list[Margin]:
    return [Margin(name, col(name), weights) for name, weights in targets.items()]


def sum_tokens_by(df, group_col: str, weight_col: str) -> dict:
    return dict(
        df.groupBy(group_col)
        .agg(expr(f"sum(n_tokens * double({weight_col}))"))
        .collect()
    )


def test_margins_hold_in_expectation_and_approximately_in_sample(lopsided):
    calibrated_df = calibrate(lopsided, make_margins(TARGETS), token_share=0.3)
    budget = 0.3 * calibrated_df.agg(F.sum("n_tokens")).first()[0]
    for margin, weights in TARGETS.items():
        expected = {name: weight * budget for name, weight in weights.items()}
        assert sum_tokens_by(calibrated_df, margin, "probability") == pytest.approx(
            expected, rel=1e-6
        )
        assert sum_tokens_by(calibrated_df, margin, "selected") == pytest.approx(
            expected, rel=0.06
        )


def test_raking_preserves_cell_odds_ratio():
    tokens = np.array([80.0, 20, 30, 70])
    rows = np.arange(4) // 2
    columns = np.arange(4) % 2
    targets = [np.array([10.0, 30]), np.array([25.0, 15])]
    a, b, c, d = tokens * rake(tokens, [rows, columns], targets)
    assert (a + b, a + c, c + d) == pytest.approx((10, 25, 30))
    assert a * d / (b * c) == pytest.approx(80 * 70 / (20 * 30))


def test_fully_samples_scarce_category_and_excludes_unlisted_category(lopsided):
    calibrated_df = calibrate(
        lopsided, make_margins({"source": {"books": 9, "web": 1}}), tokens=lit(1)
    )
    n_books = lopsided.where("source = 'books'").count()
    assert sum_tokens_by(calibrated_df, "source", "probability") == pytest.approx(
        {"books": n_books, "web": 10_000 - n_books, None: 0}
    )


def test_sample_depends_on_seed_but_not_partitioning(lopsided):
    def sample_ids(df, seed):
        return to_sorted_rows(
            sample_mixture(df, make_margins(TARGETS), seed=seed).select("doc_id")
        )

    assert (
        sample_ids(lopsided, 0)
        == sample_ids(lopsided.repartition(5), 0)
        != sample_ids(lopsided, 1)
    )


@pytest.mark.parametrize("max_cells", [0, mixing.MAX_BROADCAST_CELLS])
@pytest.mark.parametrize(
    ("category", "weights"),
    [("doc_id", {0: 3, 1: 1}), ("doc_id = 0", {True: 3, False: 1})],
)
def test_weights_accept_integer_and_boolean_keys(
    spark, monkeypatch, max_cells, category, weights
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", max_cells)
    margin = Margin("topic", expr(category), weights)
    calibrated_df = calibrate(make_documents(spark, [prose(0), prose(1)]), [margin])
    assert to_sorted_rows(
        calibrated_df.select("doc_id", F.round("probability", 6))
    ) == [(0, 0.75), (1, 0.25)]


@pytest.mark.parametrize("number", [-1, np.inf, np.nan])
def test_rejects_negative_or_non_finite_weight_and_exponent(spark, number):
    with pytest.raises(ValueError, match="finite"):
        Margin("source", col("source"), {"web": number})
    with pytest.raises(ValueError, match="finite"):
        Margin("source", col("source"), exponent=number)


@pytest.mark.parametrize("names", [[], ["lang", "Lang"]])
def test_rejects_empty_margins_and_duplicate_margin_names(spark, names):
    with pytest.raises(ValueError, match="margin"):
        calibrate(
            make_documents(spark, []), [Margin(name, col("lang")) for name in names]
        )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    df = make_documents(spark, texts, ids).withColumn(
        "lang", when(col("doc_id") > 3, "en")
    )
    df = with_conflicting_columns(df)
    calibrated_rows = calibrate(df, default_margins()).collect()
    assert len(calibrated_rows) == len(texts) and all(
        0 <= row.probability <= 1 for row in calibrated_rows
    )
    assert len({row for row in calibrated_rows if row.doc_id == 50}) == 1
    full_sample_df = sample_mixture(df, default_margins(), token_share=1)
    assert to_sorted_rows(full_sample_df) == to_sorted_rows(df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_selects_nothing_from_corpus_without_tokens(spark, texts):
    calibrated_df = calibrate(make_documents(spark, texts), default_margins())
    assert to_sorted_rows(calibrated_df.select("probability", "selected")) == [
        (0.0, False)
    ] * len(texts)


@pytest.mark.parametrize(
    ("targets", "token_share"),
    [
        (TARGETS, 0.3),
        ({"source": {"books": 9, "web": 1}}, 0.5),
        ({"source": None}, 0.9),
    ],
)
def test_probabilities_are_unchanged_when_cells_exceed_broadcast_limit(
    lopsided, monkeypatch, targets, token_share
):
    def run_calibration():
        calibrated_df = calibrate(lopsided, make_margins(targets), token_share)
        return calibrated_df.toPandas().sort_values("doc_id", ignore_index=True)

    in_memory_pdf = run_calibration()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", 2)
    distributed_pdf = run_calibration()
    assert np.allclose(
        distributed_pdf.pop("probability"), in_memory_pdf.pop("probability"), 0, 1e-8
    )
    assert distributed_pdf.equals(in_memory_pdf)


@pytest.mark.parametrize("texts", [[None, ""], EDGE_CASE_TEXTS])
def test_handles_edge_case_rows_without_broadcast(
    spark, monkeypatch, no_broadcasts, texts
):
    df = with_conflicting_columns(make_documents(spark, texts))
    expected = to_sorted_rows(sample_mixture(df, default_margins(), token_share=1))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", 0)
    assert (
        to_sorted_rows(sample_mixture(df, default_margins(), token_share=1)) == expected
    )


def test_source_mixture_query_rebalances_languages(spark, sample_dir):
    mixture_pdf = queries.source_mixture(spark, sample_dir).toPandas()
    mixture_pdf["expected"] = mixture_pdf.n_tokens * mixture_pdf.probability
    assert mixture_pdf.expected.sum() == pytest.approx(mixture_pdf.n_tokens.sum() / 2)
    totals_by_lang = mixture_pdf.groupby("lang")[["n_tokens", "expected"]].sum()
    sqrt_tokens = np.sqrt(totals_by_lang.n_tokens)
    shares = totals_by_lang.expected / totals_by_lang.expected.sum()
    assert list(shares) == pytest.approx(
        list(sqrt_tokens / sqrt_tokens.sum()), rel=1e-3
    )
