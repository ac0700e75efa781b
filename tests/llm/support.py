"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from math import log
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.llm.identifiers import find_identifiers

TERM_PATTERN = r"[^\W_]+"

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key words lines n_words score fingerprint keeper places cell topic probability selected "
    "lot n_tokens spans term count number label host templates kept _salt _copy_number"
).split()

_SYLLABLES = "ba do fi gu ka le mo ni pu ra se ti vo wu".split()
_COMMON = "the of and to in is that it for was".split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic text that resembles a clean document and differs for every seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_COMMON) if rng.random() < 0.3 else rare_word

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "ÄÖÜ İstanbul ΟΔΟΣ straße no break 😀😀 \x00 \x1c 漢字、かな。",
    "echo " * 60,
    "a line\r\na line\r\n\n\na line\n  \n  \n#*$%&|<>",
    "x" * 50_000,
    prose(99, 40_000),
]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(document_table(texts, ids)).repartition(3)


def document_table(
    texts: Sequence[str | None], ids: Iterable[int | None] | None = None
) -> pa.Table:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_revealing_terms(texts: Sequence[str]) -> set[str]:
    """Find revealing terms and stems by brute-force counting of every term-entity pair.

    A term is revealing if its pointwise mutual information (PMI) with an entity is at least 90% of
    that entity's information content.
    """
    doc_terms = [set(re.findall(TERM_PATTERN, text.lower())) for text in texts]
    doc_terms = [terms | {f"{term[:3]}*" for term in terms} for terms in doc_terms]
    doc_freq = Counter(term for terms in doc_terms for term in terms)
    entity_docs = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for kind, start, end in find_identifiers(text):
            strip_pattern = "[^0-9]" if kind in ("card", "phone") else ""
            entity_docs[kind, re.sub(strip_pattern, "", text[start:end].lower())].add(
                doc_id
            )
    return {
        term
        for doc_ids in entity_docs.values()
        for term, n_both in Counter(
            term for doc_id in doc_ids for term in doc_terms[doc_id]
        ).items()
        if log(n_both * len(texts) / (len(doc_ids) * doc_freq[term]))
        >= 0.9 * log(len(texts) / len(doc_ids))
    }


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create(
                table
            )
        return connection.sql(statement).to_arrow_table()
