"""Train an online learner on a bounded sample of labelled texts, and save and load its weights."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, lit, sequence, xxhash64

from meterhouse.llm.arrays import text_slices
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.tables import scratch_table
from meterhouse.sources.parquet import write_parquet

Weights = dict[str, np.ndarray]
Examples = Iterator[tuple[pa.Array, np.ndarray]]

_EXAMPLE_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingSchedule:
    """Train on at most `max_rows` rows, with enough passes for `steps` updates, up to `max_passes`."""

    max_rows: int
    steps: int
    max_passes: int

    def passes(self, n_rows: int) -> int:
        return min(self.max_passes, ceil(self.steps / max(n_rows, 1)))


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    fit_fn: Callable[[Examples, int], Weights],
    schedule: TrainingSchedule,
) -> Weights:
    """Run `fit_fn(examples, n_examples)` in a single task, reshuffling the sample for each pass.

    `labels` has `doc_id` and `label` (0 or 1). Rows with a null in either column or no matching
    document are dropped. Duplicate ids are merged into one example, using the mean label and the
    first text in sort order. Sampling and ordering are based on id hashes, so a retried task
    produces the same weights. The sample is streamed through the task and never collected.
    """
    targets_df = labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    targets_df = targets_df.dropna().join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = targets_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        schedule.max_rows
    )
    sample_df = scratch_table(sample_df, "training-sample")
    n_rows = sample_df.count()
    n_passes = schedule.passes(n_rows)
    if not n_rows:
        return fit_fn(iter(()), 0)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            (batch["text"][row_slice], batch["label"][row_slice].to_numpy())
            for batch in batches
            for row_slice in text_slices(batch["text"], _EXAMPLE_BYTES)
        )
        yield pa.record_batch(
            {"weights": [_to_bytes(fit_fn(examples, n_rows * n_passes))]}
        )

    training_df = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(1)
        .withColumn("pass", explode(sequence(lit(1), lit(n_passes))))
        .sortWithinPartitions("pass", xxhash64("pass", "doc_id"))
    )
    return _from_bytes(
        training_df.mapInArrow(fit_partition, "weights binary").collect()[0].weights
    )


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Write a classifier's weights to a new directory."""
    write_parquet(
        spark.createDataFrame(pa.table({"weights": [_to_bytes(weights)]})), path
    )


def load_weights(spark: SparkSession, path: str) -> Weights:
    return _from_bytes(spark.read.parquet(path).first().weights)


def _to_bytes(weights: Weights) -> bytes:
    buffer = BytesIO()
    np.savez(buffer, **weights)
    return buffer.getvalue()


def _from_bytes(data: bytes) -> Weights:
    return dict(np.load(BytesIO(data)))
