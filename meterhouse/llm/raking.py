"""Raking (iterative proportional fitting) of token totals to the targets of several margins.

A cell table has one row per combination of categories: `cell`, a struct with a string field per
margin, and its `tokens`. A sampling plan assigns each cell a `probability`. With few sources the
table is raked in memory. With many, such as one per web domain, the same iterations run in Spark.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, try_divide, when

from meterhouse.llm.tables import scratch_table, skew_safe_join, working_tables

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

_Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Margin:
    """A categorical dimension of the documents and each category's target share of sampled tokens.

    If `weights` is set, shares are proportional to it and unlisted categories get zero. Otherwise,
    shares are proportional to token counts raised to `exponent`: 1 preserves the distribution and
    0 makes it uniform. Categories are compared as strings, so 7 equals "7", and null is a regular
    category. A negative, infinite or NaN weight or exponent raises `ValueError`.
    """

    name: str
    category: Column
    weights: Mapping[str | int | None, float] | None = None
    exponent: float = 0.5

    def __post_init__(self) -> None:
        if not all(
            0 <= value < inf for value in (self.exponent, *self.listed().values())
        ):
            raise ValueError(
                f"weights and exponent of {self.name} must be finite and at least 0"
            )

    def listed(self) -> dict[str | None, float]:
        """Return `weights` with each key formatted as Spark would cast it to a string."""

        def to_spark_string(name: str | int | None) -> str | None:
            if name is None:
                return None
            return str(name).lower() if isinstance(name, bool) else str(name)

        return {
            to_spark_string(name): float(weight)
            for name, weight in (self.weights or {}).items()
        }


def plan_in_memory(
    cells: DataFrame, margins: Sequence[Margin], fraction: float
) -> DataFrame:
    """Compute a plan that samples `fraction` of the tokens. `cells` must fit in driver memory."""
    table = cells.orderBy("cell").toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    encoded = [
        c.dictionary_encode("encode") for c in table["cell"].combine_chunks().flatten()
    ]
    category_ids = [column.indices.to_numpy() for column in encoded]
    probabilities = rake(
        tokens, category_ids, _margin_targets(margins, encoded, tokens, fraction)
    )
    plan = pa.table({"cell": table["cell"], "probability": probabilities})
    return cells.sparkSession.createDataFrame(plan)


def plan_in_tables(
    cells: DataFrame, margins: Sequence[Margin], fraction: float
) -> DataFrame:
    """Compute and materialise the same plan as `plan_in_memory` using Spark.

    Scales to any number of cells and categories.
    """
    with working_tables(cells.sparkSession, "raking") as store:
        targets = list(_target_tables(cells, margins, fraction, store))
        cells = cells.withColumn("factor", (col("tokens") > 0).cast("double"))
        for _ in range(_MAX_ITERATIONS):
            cells = cells.withColumn("before", _probability())
            for margin, target in reversed(list(zip(margins, targets))):
                cells = _rescale_factors(_with_category(cells, margin), target, store)
            cells = store(cells)
            if cells.filter(
                F.abs(_probability() - col("before")) > _TOLERANCE
            ).isEmpty():
                break
        return scratch_table(
            cells.select("cell", _probability().alias("probability")), "mixture"
        )


def rake(
    tokens: np.ndarray, categories: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling probabilities, capped at 1, to each category's token target."""
    factors = np.where(tokens > 0, 1.0, 0.0)
    for _ in range(_MAX_ITERATIONS):
        previous = np.minimum(factors, 1)
        for category, target in reversed(list(zip(categories, targets))):
            totals = np.bincount(category, tokens * np.minimum(factors, 1), len(target))
            scale = np.divide(
                target, totals, out=np.ones_like(target), where=totals > 0
            )
            # Cap the factor, which would otherwise grow without bound for a fully sampled cell.
            factors = np.minimum(factors * scale[category], 1 / _TOLERANCE)
        if np.allclose(np.minimum(factors, 1), previous, rtol=0, atol=_TOLERANCE):
            break
    return np.minimum(factors, 1)


def _margin_targets(
    margins: Sequence[Margin],
    encoded: list[pa.DictionaryArray],
    tokens: np.ndarray,
    fraction: float,
) -> list[np.ndarray]:
    """Compute each margin's token targets by category. All margins sum to the same total."""
    weights, eligible = [], tokens
    for margin, column in zip(margins, encoded):
        category_ids = column.indices.to_numpy()
        if margin.weights is None:
            weights.append(np.bincount(category_ids, tokens) ** margin.exponent)
        else:
            explicit_weights, names = margin.listed(), column.dictionary.to_pylist()
            weights.append(
                np.array([explicit_weights.get(name, 0) for name in names], float)
            )
        eligible = eligible * (weights[-1][category_ids] > 0)
    budget = min(fraction * tokens.sum(), eligible.sum())
    capacities = [
        np.bincount(column.indices.to_numpy(), eligible) for column in encoded
    ]
    return [
        _allocate_budget(budget, w, capacity)
        for w, capacity in zip(weights, capacities)
    ]


def _allocate_budget(
    budget: float, weights: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, capping each category at its `capacity`."""
    quotas = np.zeros(len(weights))
    active = (weights > 0) & (capacity > 0)
    while active.any():
        quotas[active] = (
            (budget - quotas[~active].sum()) * weights[active] / weights[active].sum()
        )
        saturated = active & (quotas > capacity)
        if not saturated.any():
            break
        quotas[saturated], active = capacity[saturated], active & ~saturated
    return quotas


def _probability() -> Column:
    return least("factor", lit(1.0))


def _with_category(cells: DataFrame, margin: Margin) -> DataFrame:
    """Add the margin's `category`, wrapped in a struct to make it a null-safe join key."""
    return cells.withColumn("category", struct(col("cell")[margin.name].alias("name")))


def _category_totals(cells: DataFrame, margin: Margin) -> DataFrame:
    return (
        _with_category(cells, margin)
        .groupBy("category")
        .agg(F.sum("tokens").alias("tokens"))
    )


def _rescale_factors(cells: DataFrame, targets: DataFrame, store: _Store) -> DataFrame:
    """Run one step of `rake`: scale each category's factors by target / current total."""
    totals = cells.groupBy("category").agg(
        F.sum(_probability() * col("tokens")).alias("now")
    )
    scale = coalesce(try_divide("target", "now"), lit(1.0)).alias("step")
    scales = store(totals.join(targets, "category").select("category", scale))
    factor = least(col("factor") * col("step"), lit(1 / _TOLERANCE))
    joined = skew_safe_join(cells, scales, ["category"], col("cell"))
    return joined.withColumn("factor", factor).drop("category", "step")


def _target_tables(
    cells: DataFrame, margins: Sequence[Margin], fraction: float, store: _Store
) -> Iterator[DataFrame]:
    """Yield a (`category`, `target`) table per margin, matching `_margin_targets`."""

    def sum_tokens(df: DataFrame) -> int:
        return df.agg(F.sum("tokens")).first()[0] or 0

    weight_tables = [store(_weight_table(cells, margin)) for margin in margins]
    eligible = cells
    for margin, weights in zip(margins, weight_tables):
        weighted = skew_safe_join(
            _with_category(eligible, margin), weights, ["category"], col("cell")
        )
        eligible = store(weighted.filter("weight > 0").select("cell", "tokens"))
    budget = min(fraction * sum_tokens(cells), sum_tokens(eligible))
    for margin, weights in zip(margins, weight_tables):
        capacity = _category_totals(eligible, margin).withColumnRenamed("tokens", "has")
        categories = store(weights.join(capacity, "category", "left").fillna(0, "has"))
        uncapped_target = _water_filling_level(budget, categories) * col("weight")
        yield categories.select(
            "category", least("has", uncapped_target).alias("target")
        )


def _weight_table(cells: DataFrame, margin: Margin) -> DataFrame:
    totals = _category_totals(cells, margin)
    if margin.weights is None:
        return totals.select(
            "category", F.pow("tokens", margin.exponent).alias("weight")
        )
    explicit_weights = cells.sparkSession.createDataFrame(
        [((name,), weight) for name, weight in margin.listed().items()],
        "category struct<name:string>, weight double",
    )
    return (
        totals.select("category")
        .join(explicit_weights, "category", "left")
        .fillna(0, "weight")
    )


def _water_filling_level(budget: float, categories: DataFrame) -> float:
    """Find the tokens per unit weight that exhaust the budget, capping each category at `has`."""
    level = 0.0
    while True:
        saturated = (col("has") == 0) | (col("has") <= level * col("weight"))
        allocated, active_weight = categories.agg(
            F.sum(when(saturated, col("has")).otherwise(0)),
            F.sum(when(~saturated, col("weight"))),
        ).first()
        if not active_weight or (budget - allocated) / active_weight <= level:
            return level
        level = (budget - allocated) / active_weight
