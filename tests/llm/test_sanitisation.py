"""Tests for redacting PII and revealing terms. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256
from math import log
from time import perf_counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import queries, sanitisation
from meterhouse.llm.identifiers import find_identifiers
from meterhouse.llm.sanitisation import (
    SanitisationPolicy,
    disclosures,
    find_personal_data,
    sanitise,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TERM_PATTERN,
    collect_by_id,
    make_documents,
    reference_revealing_terms,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.plans import count_python_operators, count_shuffles

CARD = "4111 1111-1111 1111"
PHONE = "+1 (555) 010-0199"


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def mask_spans(text: str, spans: list[tuple]) -> str:
    for _, start, end in spans:
        text = text[:start] + " " * (end - start) + text[end:]
    return text


FRAGMENTS = [
    *"a@._+- (é😀٣019",
    "255.",
    "256.",
    "007.",
    "1.2.",
    "a@b.c",
    CARD,
    PHONE,
    "5555",
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_pii_spans(text)


def test_find_identifiers_scans_long_runs_in_linear_time():
    start_time = perf_counter()
    assert (
        find_identifiers(f"{'a' * 200_000} {'7' * 200_000} 1.1.1.{'9' * 9000} x@y")
        == []
    )
    assert perf_counter() - start_time < 5


@pytest.fixture(scope="module")
def letters(spark):
    """Build a corpus linking two names to one phone number; only the first has a common prefix."""
    phone_texts = [f"Call Marlowe Quixby on {PHONE} about item{n}." for n in range(4)]
    duplicate_texts = ["Zanzibar zebra zed@mail.example"] * 5
    filler_texts = [f"Call the market on day{n} about it." for n in range(90)]
    return make_documents(
        spark,
        [*phone_texts, *duplicate_texts, "Quixby paid with " + CARD, *filler_texts],
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(letters):
    disclosures_df = disclosures(
        letters, SanitisationPolicy(max_disclosure=0, min_texts=3)
    )
    scores = {term: score for _, term, score in disclosures_df.collect()}
    assert {row.entity for row in disclosures_df.collect()} == {"phone:15550100199"}
    assert scores["marlowe"] == pytest.approx(1)
    assert scores["quixby"] == pytest.approx(log(0.04 / (0.04 * 0.05)) / -log(0.04))
    assert scores["call"] == scores["mar*"] == pytest.approx(log(1 / 0.94) / -log(0.04))


def test_revealing_terms_are_generalised_if_safe_and_otherwise_removed(
    letters, either_join
):
    rows = collect_by_id(find_personal_data(letters, SanitisationPolicy(min_texts=3)))
    assert rows[0].text == "Call Mar* [REMOVED] on [PHONE] about item0."
    assert [span[:3] for span in rows[0].spans] == [
        *(("phone", 23, 40), ("term", 5, 12), ("term", 13, 19))
    ]
    assert rows[4].text == "Zanzibar zebra [EMAIL]"
    assert rows[9].text == "[REMOVED] paid with [CARD]"
    assert rows[10][1:] == ([], "Call the market on day0 about it.")


def test_default_policy_flags_terms_from_single_text_at_any_distance(spark):
    texts = [
        "Faraway the and of to Zanzibar zed@mail.example",
        *["the and of to zany"] * 9,
    ]
    rows = collect_by_id(find_personal_data(make_documents(spark, texts)))
    assert [rows[i].text for i in range(10)] == [
        "[REMOVED] the and of to Zan* [EMAIL]",
        *texts[1:],
    ]


def test_disclosure_ignores_term_position_in_document(spark):
    job_title = "head of sales at the old mill"
    near_texts = [
        f"Marlowe, {job_title}, Quixby {PHONE} mq@mail.example day{n}" for n in range(5)
    ]
    far_texts = [
        f"Marlowe Quixby, {job_title}, {PHONE} mq@mail.example day{n}" for n in range(5)
    ]
    filler_texts = [f"{job_title} day{n % 5}" for n in range(90)]
    disclosures_df = disclosures(
        make_documents(spark, [*near_texts, *far_texts, *filler_texts])
    )
    assert to_sorted_rows(
        disclosures_df.filter("term IN ('marlowe', 'quixby', 'sales', 'day0')")
    ) == [
        (entity, name, 1.0)
        for entity in ("email:mq@mail.example", "phone:15550100199")
        for name in ("marlowe", "quixby")
    ]


def test_sanitises_revealing_terms_in_documents_without_identifiers(spark, either_join):
    phone_texts = [f"Marlowe Quixby {PHONE} day{n}" for n in range(10)]
    filler_texts = [f"the market on day{n % 10}" for n in range(89)]
    rows = collect_by_id(
        find_personal_data(
            make_documents(spark, ["Ask MARLOWE Quixby", *phone_texts, *filler_texts])
        )
    )
    assert rows[0].text == "Ask MAR* [REMOVED]"
    assert [span[:3] for span in rows[0].spans] == [("term", 4, 11), ("term", 12, 18)]
    assert [rows[n][1:] for n in range(11, 100)] == [
        ([], text) for text in filler_texts
    ]


@pytest.mark.parametrize(("min_texts", "name"), [(1, "[REMOVED]"), (2, "Quixby")])
def test_min_texts_threshold_applies_corpus_wide(spark, min_texts, name):
    texts = [f"Quixby {PHONE}", "Ask Quixby", *["Ask"] * 1100]
    rows = collect_by_id(
        sanitise(make_documents(spark, texts), SanitisationPolicy(min_texts=min_texts))
    )
    assert (rows[0].text, rows[1].text) == (f"{name} [PHONE]", f"Ask {name}")


def test_higher_max_disclosure_keeps_term_that_also_occurs_elsewhere(letters):
    rows = collect_by_id(
        find_personal_data(
            letters, SanitisationPolicy(max_disclosure=0.99, min_texts=3)
        )
    )
    assert rows[0].text == "Call Mar* Quixby on [PHONE] about item0."


def test_entity_in_every_document_has_no_revealing_terms(spark):
    df = make_documents(spark, [f"help{n} desk a@b.example" for n in range(4)])
    assert to_sorted_rows(sanitise(df).select("text")) == [
        (f"help{n} desk [EMAIL]",) for n in range(4)
    ]


def test_redacts_card_number_directly_after_ip_address(spark):
    (row,) = find_personal_data(make_documents(spark, [f"10.0.0.1 {CARD}"])).collect()
    assert ([span.kind for span in row.spans], row.text) == (["ip"], "[IP] [CARD]")


def test_preserves_edge_case_rows_and_other_columns(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        ("😀 a@10.0.0.1 é", "😀 [EMAIL] [REMOVED]")
    ] * 3
    pairs.append(
        (
            f"{EDGE_CASE_TEXTS[-1]} {CARD} Quixby",
            f"{EDGE_CASE_TEXTS[-1]} [CARD] [REMOVED]",
        )
    )
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 1]
    input_df, expected_df = (
        with_conflicting_columns(make_documents(spark, texts, ids))
        for texts in zip(*pairs)
    )
    assert_same_rows(sanitise(input_df).drop("n_chars"), expected_df.drop("n_chars"))
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_personal_data_query_matches_reference(spark, sample_dir):
    rows = collect_by_id(queries.personal_data(spark, sample_dir))
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(rows) == len(documents) and any(
        "term:" in row.spans for row in rows.values()
    )
    revealing_terms = reference_revealing_terms(
        [document["text"] for document in documents]
    )
    for document in documents:
        row, spans = rows[document["doc_id"]], reference_pii_spans(document["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            serialised_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, sha256(serialised_spans.encode()).hexdigest())
        term_spans = [
            ("term", *match.span())
            for match in re.finditer(TERM_PATTERN, mask_spans(document["text"], spans))
            if match[0].lower() in revealing_terms
        ]
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans + term_spans
        )


def test_prefilter_false_positives_are_not_redacted(spark, monkeypatch, either_join):
    monkeypatch.setattr(sanitisation, "_MAX_SCREEN_BITS", 64)
    names = " ".join(f"q{n}" for n in range(80))
    texts = [f"the market {names} {PHONE}", *["the market"] * 20]
    rows = collect_by_id(sanitise(make_documents(spark, texts)))
    assert rows[0].text == f"the market {'[REMOVED] ' * 80}[PHONE]"
    assert [rows[n].text for n in range(1, 21)] == texts[1:]


def test_each_text_passes_through_one_python_operator_with_or_without_shuffle(
    spark, either_join
):
    sanitised_df = sanitise(make_documents(spark, [f"Quixby {PHONE}", "Ask", "", None]))
    assert count_python_operators(sanitised_df) == (
        2 if count_shuffles(sanitised_df) else 1
    )
    rows = collect_by_id(sanitised_df)
    assert [rows[n].text for n in range(4)] == ["[REMOVED] [PHONE]", "Ask", "", None]
