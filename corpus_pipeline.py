"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the full output of the previous stage and preserves its columns, including any
extra ones. Only `personal_data` modifies values. Handling of nulls, duplicates and empty input is
documented on each stage's operator; an empty corpus produces an empty mixture.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterhouse.llm.cli import main
from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.mixing import sample_mixture, default_margins
from meterhouse.llm.quality_rules import filter_by_quality
from meterhouse.llm.sanitisation import sanitise
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.llm.tables import write_table
from meterhouse.sources.archive import Archive
from meterhouse.sources.filesystem import FileSystem
from meterhouse.sources.scratch import create_scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold, including those with null or empty text."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, Archive(spark, sf_dir).read("benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that reveal them, then recompute `n_chars`."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return sample_mixture(docs, default_margins())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output to Parquet.

    Each output is deleted once the next is written, so at most two copies exist at a time.
    """
    folder = create_scratch_folder(spark, "corpus")
    docs = Archive(spark, sf_dir).read("documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{index}")
        if index:
            FileSystem(spark, folder).discard(f"{folder}/{index - 1}")
    return docs


if __name__ == "__main__":
    sys.exit(main({"run": run}))
