"""Redaction of personal data and the terms that could reveal it (Sánchez and Batet, 2016).

Each identifier in the corpus, such as an address or number, is a protected entity. An entity c has
information content IC(c) = -log p(c), of which a term t discloses the pointwise mutual information
PMI(c; t) = log(p(c, t) / (p(c) p(t))), where p is the fraction of all documents. For example, a
surname that rarely occurs outside the documents containing one phone number discloses nearly all
of that number's information, regardless of their distance in the text. Such a term is generalised
to its prefix if the prefix passes the same disclosure test, and is removed otherwise.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    log,
    md5,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from meterhouse.llm.arrays import Words, distinct_pairs, map_text_column, text_slices
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from meterhouse.llm.tables import (
    broadcast_if_small,
    is_broadcastable,
    scratch_table,
    skew_safe_join,
    working_tables,
)
from meterhouse.operators.bloom import BITS_PER_KEY, BloomFilter


@dataclass(frozen=True)
class SanitisationPolicy:
    """Thresholds that determine whether a term reveals an entity."""

    # Sanitise terms that disclose at least this fraction of an entity's information content.
    max_disclosure: float = 0.9
    # Minimum number of distinct texts in which the term and entity co-occur. Most people are
    # mentioned only once, so the default treats a term that rarely occurs elsewhere as revealing,
    # at the cost of also redacting harmless rare terms in the same document.
    min_texts: int = 1


DEFAULT_POLICY = SanitisationPolicy()
STEM_CHARS = 3
REDACTION_PLACEHOLDER = "[REMOVED]"

Replacement = tuple[str, int, int, str]
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,replacement:string>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int32", "end": "int32", "replacement": "string"}
    )
)
_TERM_PATTERN = re.compile(r"(?<![^\W_])[^\W_]+")
# Up to this many terms, searching for each one is faster than tokenising the whole text.
_FEW_TERMS = 64
_COUNT_SLICE_BYTES = 4 << 20
_BLOOM_BITS_PER_VALUE = 128
_MAX_SCREEN_BITS = 1 << 28
_BLOOM_NUM_HASHES = 4
# Size limits for the broadcast table of common terms.
_MAX_COMMON_TERMS = 500_000
_MAX_COMMON_CHARS = 24
_SPARK_HASH_SEED = 42


def find_personal_data(
    documents: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each row's `doc_id`, personal data `spans` and redacted `text`.

    Spans use code point offsets and are ordered by kind (email, ip, card, phone, term), then by
    start. A number that only becomes detectable once an adjacent one is masked is also masked.
    A revealing term is sanitised in every document containing it, even those with no identifier.
    Null text stays null and has no spans. Duplicate rows and rows with a null id are preserved.
    Other columns are ignored, and empty input produces an empty result.
    """
    redacted = _redact_documents(documents.select("doc_id", "text"), policy)
    return redacted.select("row.doc_id", "spans", "row.text")


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving all rows and columns."""
    return _redact_documents(documents, policy).select("row.*")


def disclosures(
    documents: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return an audit table of each `entity`, revealing `term` and disclosed `share`."""
    with _find_revealing_terms(documents, policy) as (entities, revealing):
        pairs = skew_safe_join(entities, revealing, ["circle"], col("entity"))
        return scratch_table(pairs.select("entity", "term", "share"), "disclosures")


def masking_edits(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the masking `edits` for each row containing an identifier."""
    edits = _redact_text(col("row.text"), array().cast("array<string>"), None)["spans"]
    return _filter_with_identifiers(documents.select("doc_id", "text")).select(
        "row.*", edits.alias("edits")
    )


def _contains_identifiers() -> Column:
    def has_identifiers(texts: pa.Array) -> np.ndarray:
        return np.array(
            [bool(text and find_identifiers(text)) for text in texts.tolist()]
        )

    # Prefilter in the JVM: most texts cannot contain an identifier and need not be sent to Python.
    text = text_or_empty()
    return map_text_column(
        has_identifiers,
        when(text.rlike(PREFILTER_PATTERN), text).otherwise(""),
        "boolean",
    )


def _filter_with_identifiers(documents: DataFrame) -> DataFrame:
    """Materialise the rows that contain an identifier, each as a `row` struct."""
    matching = documents.filter(_contains_identifiers())
    return scratch_table(matching.select(struct("*").alias("row")), "personal-data")


def _redact_documents(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each `row` with its text redacted, along with the replaced `spans`.

    A text's revealing terms are its Bloom filter matches minus the few false positives. An exact
    join identifies the false positives, so only texts that contain one need to be shuffled.
    """
    text_key = md5(text_or_empty()).alias("text_key")
    with working_tables(documents.sparkSession, "term-search") as store:
        with _find_revealing_terms(documents, policy) as (_, pairs):
            revealing = store(pairs.select("term").distinct())
        screen = _build_bloom_filter(revealing, "term")
        candidates = store(
            documents.select(text_key, text_or_empty().alias("text")).mapInArrow(
                partial(_terms_by_text, screen=screen), "text_key string, term string"
            )
        )
        false_positives = store(
            candidates.select("term").distinct().join(revealing, "term", "left_anti")
        )
        exempt_terms = skew_safe_join(
            candidates, false_positives, ["term"], col("text_key")
        )
        exempt_terms = exempt_terms.groupBy("text_key").agg(
            collect_set("term").alias("spared")
        )
        exempt_terms = scratch_table(exempt_terms, "spared-terms")
    return (
        _with_exempt_terms(
            documents.select(struct("*").alias("row"), text_key), exempt_terms
        )
        .withColumn(
            "new", _redact_text(text_or_empty("row.text"), col("spared"), screen)
        )
        .withColumn("text", coalesce("new.text", col("row.text").cast("string")))
        .select(col("row").withField("text", col("text")).alias("row"), "new.spans")
    )


def _with_exempt_terms(keyed_rows: DataFrame, exempt_terms: DataFrame) -> DataFrame:
    """Join each `row` to `spared`, the terms in its text that are exempt from redaction.

    `exempt_terms` is a materialised table covering a small fraction of the texts. The lookup stays
    in the JVM because each extra Python step in a task needs its own worker and its own copy of
    the batch, and the executor keeps that worker alive afterwards.
    """
    if is_broadcastable(exempt_terms):
        return keyed_rows.join(broadcast(exempt_terms), "text_key", "left").select(
            "row", "spared"
        )
    key_filter = BloomFilter.build(
        exempt_terms, "text_key", _bloom_filter_bits(exempt_terms) // BITS_PER_KEY
    )
    key_filter = key_filter._replace(blocks=broadcast(key_filter.blocks))
    flagged = key_filter.flag_members(keyed_rows, "text_key", "suspect")
    # Duplicate texts share a join key. Adaptive query execution splits any skewed partitions.
    joined = (
        flagged.filter("suspect")
        .join(exempt_terms, "text_key", "left")
        .select("row", "spared")
    )
    return joined.union(
        flagged.filter("NOT suspect").select("row", array().cast("array<string>"))
    )


def _bloom_filter_bits(table: DataFrame) -> int:
    return min((table.count() + 1) * _BLOOM_BITS_PER_VALUE, _MAX_SCREEN_BITS)


def _build_bloom_filter(table: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter over a materialised table's string column."""
    n_blocks = _bloom_filter_bits(table) // 64
    digest = xxhash64(column)
    start = shiftrightunsigned(digest, 32)
    step = digest.bitwiseAND(0xFFFFFFFF)
    probes = [
        (start + probe * step) % (n_blocks * 64) for probe in range(_BLOOM_NUM_HASHES)
    ]
    nonzero_blocks = (
        table.select(explode(array(*probes).cast("array<int>")).alias("bit"))
        .groupBy(expr("int(bit div 64)").alias("place"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_blocks, np.int64)
    bitset[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return table.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(screen: Broadcast, values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxh64_intdigest, encoded, repeat(_SPARK_HASH_SEED))
    digests = np.fromiter(hashes, np.uint64, len(values))
    start = (digests >> 32).astype(np.int64)
    step = (digests & 0xFFFFFFFF).astype(np.int64)
    bits = (start + np.arange(_BLOOM_NUM_HASHES)[:, None] * step) % (
        len(screen.value) * 64
    )
    return (screen.value[bits // 64] >> (bits % 64) & 1).all(axis=0)


def _candidate_terms(screen: Broadcast | None, texts: pa.Array) -> list[set[str]]:
    """Return each text's terms and generalised forms that match the Bloom filter `screen`."""
    candidates = [set() for _ in range(len(texts))]
    if screen is not None:
        vocabulary, text_ids, term_ids = _terms_and_stems(texts)
        mask = _might_contain(screen, vocabulary)[term_ids]
        for text_id, term in zip(
            text_ids[mask], vocabulary.take(term_ids[mask]).tolist()
        ):
            candidates[text_id].add(term)
    return candidates


@contextmanager
def _find_revealing_terms(
    documents: DataFrame, policy: SanitisationPolicy
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield entity groups (`entity`, `circle`) and revealing terms (`circle`, `term`, `share`)."""
    n_documents = documents.count()

    def disclosure_ratio(cooccurrence_col: str) -> Column:
        information = log(n_documents / col("n_entity"))
        return try_divide(
            information + log(col(cooccurrence_col) / col("n_term")), information
        )

    with working_tables(documents.sparkSession, "disclosure") as store:
        texts = (
            documents.filter(_contains_identifiers())
            .groupBy(text_or_empty().alias("text"))
            .count()
        )
        texts = store(texts.withColumn("text_key", md5("text")))
        mentions = store(
            texts.mapInArrow(
                _extract_entity_mentions, "text_key string, entity string, n long"
            )
        )
        entities, group_texts = _group_entities_by_texts(mentions, store)
        text_terms = store(
            texts.mapInArrow(_terms_by_text, "text_key string, term string")
        )
        doc_freqs = store(
            documents.select(text_or_empty().alias("text"))
            .mapInArrow(_document_frequencies, "term string, n long")
            .groupBy("term")
            .agg(F.sum("n").alias("n_term"))
            .join(text_terms.select("term").distinct(), "term")
        )
        rare_terms = store(
            _drop_common_terms(text_terms, doc_freqs, group_texts, n_documents, policy)
        )
        revealing = store(
            skew_safe_join(rare_terms, doc_freqs, ["term"], col("text_key"))
            .join(broadcast_if_small(group_texts), "text_key")
            # Prune pairs below the threshold even with the term in all of the entity's documents.
            .filter(disclosure_ratio("n_entity") >= policy.max_disclosure)
            .groupBy("circle", "n_entity", "term", "n_term")
            .agg(F.sum("n").alias("n_both"), count("*").alias("n_texts"))
            .filter(col("n_texts") >= policy.min_texts)
            .select("circle", "term", disclosure_ratio("n_both").alias("share"))
            .filter(col("share") >= policy.max_disclosure)
        )
        yield entities.select("entity", "circle"), revealing


def _drop_common_terms(
    text_terms: DataFrame,
    doc_freqs: DataFrame,
    group_texts: DataFrame,
    n_documents: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Drop most (text, term) pairs whose term is too common to reveal any entity in the text.

    To reveal an entity found in n of N documents, a term can occur in at most
    n * (N / n)^(1 - max_disclosure) documents. A few frequent terms account for most pairs, so
    they are checked against this bound before the main join.
    """
    total = doc_freqs.agg(F.sum("n_term")).first()[0] or 0
    common_terms = doc_freqs.filter(
        (col("n_term") > total / _MAX_COMMON_TERMS)
        & (length("term") <= _MAX_COMMON_CHARS)
    )
    max_entity_freq = F.max("n_entity")
    freq_limit = (
        max_entity_freq
        * F.pow(n_documents / max_entity_freq, 1 - policy.max_disclosure)
        + 1
    )
    freq_limits = group_texts.groupBy("text_key").agg(freq_limit.alias("ceiling"))
    return (
        text_terms.join(broadcast_if_small(freq_limits), "text_key")
        .join(broadcast(common_terms), "term", "left")
        .filter(zeroifnull("n_term") <= col("ceiling"))
        .select(*text_terms.columns)
    )


def _group_entities_by_texts(
    mentions: DataFrame, store: Callable
) -> tuple[DataFrame, DataFrame]:
    """Group entities that occur in the same texts, returning the entities and each group's texts.

    The group key, `circle`, is a digest of those texts. Entities in a group are revealed by the
    same terms, so they are counted together. This avoids pairing every term in a contact directory
    with each of its thousands of addresses.
    """
    hashes = (F.hex(bit_xor(xxhash64(lit(salt), "text_key"))) for salt in range(2))
    entities = store(
        mentions.groupBy("entity").agg(
            concat_ws(":", *hashes).alias("circle"), F.sum("n").alias("n_entity")
        )
    )
    group_texts = skew_safe_join(mentions, entities, ["entity"], col("text_key"))
    return entities, store(group_texts.drop("entity").distinct())


def _generalise_term(term: str) -> str:
    return f"{term[:STEM_CHARS]}*"


def _terms_and_stems(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a vocabulary of terms and generalised forms, and distinct (text, term) index pairs."""
    words = Words.terms_of(texts)
    stems = pc.utf8_replace_slice(
        words.vocabulary, STEM_CHARS, 1 << 31, "*"
    ).dictionary_encode()
    stem_ids = len(words.vocabulary) + stems.indices.to_numpy()
    text_ids, term_ids, _ = distinct_pairs(words.owners, words.ids)
    stem_text_ids, stem_ids, _ = distinct_pairs(text_ids, stem_ids[term_ids])
    vocabulary = pa.concat_arrays([words.vocabulary, stems.dictionary])
    return (
        vocabulary,
        np.concatenate([text_ids, stem_text_ids]),
        np.concatenate([term_ids, stem_ids]),
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _COUNT_SLICE_BYTES):
            vocabulary, _, term_ids = _terms_and_stems(batch["text"][chunk])
            yield pa.record_batch({"term": vocabulary, "n": np.bincount(term_ids)})


def _terms_by_text(
    batches: Iterator[pa.RecordBatch], screen: Broadcast | None = None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in text_slices(batch["text"])):
            vocabulary, text_ids, term_ids = _terms_and_stems(rows["text"])
            if screen is not None:
                mask = _might_contain(screen, vocabulary)[term_ids]
                text_ids = text_ids[mask]
                term_ids = term_ids[mask]
            keys = rows["text_key"].take(text_ids)
            yield pa.record_batch({"text_key": keys, "term": vocabulary.take(term_ids)})


def _find_term_occurrences(
    text: str, identifiers: list[Span], terms: set[str]
) -> list[re.Match]:
    """Find `terms` outside the identifier spans, lowercasing the text as `Words.terms_of` does."""
    # Unlike Python's, Arrow's lowercasing preserves code point offsets.
    lower = pc.utf8_lower(pa.scalar(text, pa.string())).as_py()
    parts = []
    offset = 0
    for _, start, end in sorted(identifiers, key=lambda span: span[1]):
        parts += lower[offset:start], " " * (end - max(start, offset))
        offset = max(offset, end)
    masked = "".join(parts) + lower[offset:]
    if len(terms) > _FEW_TERMS:
        return [match for match in _TERM_PATTERN.finditer(masked) if match[0] in terms]
    matches = []
    for term in terms:
        start = masked.find(term)
        while start >= 0:
            if (match := _TERM_PATTERN.match(masked, start)) and match[0] == term:
                matches.append(match)
            start = masked.find(term, start + len(term))
    return sorted(matches, key=re.Match.start)


def _extract_entity_mentions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct (text, entity) pair, with the text's occurrence count."""

    def extract_entities(text: str) -> set[str]:
        entities = set()
        for kind, start, end in find_identifiers(text):
            value = text[start:end]
            value = (
                re.sub("[^0-9]", "", value)
                if kind in ("card", "phone")
                else value.lower()
            )
            entities.add(f"{kind}:{value}")
        return entities

    schema = pa.schema(
        {"text_key": pa.string(), "entity": pa.string(), "n": pa.int64()}
    )
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            rows = [
                (row["text_key"], entity, row["count"])
                for row in batch[chunk].to_pylist()
                for entity in extract_entities(row["text"])
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema)


def _with_placeholders(identifiers: list[Span]) -> list[Replacement]:
    return [(kind, start, end, f"[{kind.upper()}]") for kind, start, end in identifiers]


def _redact_text(
    text: Column, exempt_terms: Column, screen: Broadcast | None
) -> Column:
    """Return a struct of the `spans` to redact and the redacted `text` (null if no spans).

    Terms that match the Bloom filter `screen` are redacted unless listed in `exempt_terms`.
    """
    result_type = pa.struct({"spans": _ARROW_SPANS_TYPE, "text": pa.string()})

    def redact_row(
        text: pa.Scalar, exempt: pa.Scalar, candidates: set[str]
    ) -> tuple[list, str | None]:
        spans = _find_redaction_spans(
            text.as_py(), candidates.difference(exempt.as_py() or ())
        )
        return spans, _replace_spans(text.as_py(), spans) if spans else None

    def redact_batch(texts: pa.Array, exempt: pa.Array) -> pa.Array:
        results = (
            map(
                redact_row,
                texts[chunk],
                exempt[chunk],
                _candidate_terms(screen, texts[chunk]),
            )
            for chunk in text_slices(texts)
        )
        return pa.concat_arrays([pa.array(chunk, result_type) for chunk in results])

    return arrow_udf(redact_batch, f"struct<spans:{SPANS_SCHEMA},text:string>")(
        text, exempt_terms
    )


def _find_redaction_spans(text: str, revealing: set[str]) -> list[Replacement]:
    identifiers = find_identifiers(text)
    spans = _with_placeholders(identifiers)
    if revealing:
        for match in _find_term_occurrences(text, identifiers, revealing):
            term, (start, end) = match[0], match.span()
            can_generalise = (
                len(term) > STEM_CHARS and _generalise_term(term) not in revealing
            )
            replacement = (
                _generalise_term(text[start:end])
                if can_generalise
                else REDACTION_PLACEHOLDER
            )
            spans.append(("term", start, end, replacement))
    return spans


def _replace_spans(text: str, spans: list[Replacement]) -> str:
    """Replace `spans`, then mask any newly detectable identifiers until none remain.

    Overlapping spans are merged and use the first span's replacement.
    """
    while spans:
        parts, offset = [], 0
        for _, start, end, replacement in sorted(
            spans, key=lambda span: (span[1], -span[2])
        ):
            if start >= offset:
                parts += text[offset:start], replacement
            offset = max(offset, end)
        text = "".join(parts) + text[offset:]
        spans = _with_placeholders(find_identifiers(text))
    return text
