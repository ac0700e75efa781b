"""Test that every query with reference SQL matches it on both real and edge-case data."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from meterhouse import crosscheck
from tests.support.compare import assert_same_rows, run_sql

PACKAGES = (
    "analytics learning model network plans quality reports sketches streaming".split()
)

QUERIES = {
    name: function
    for package in PACKAGES
    for module in [import_module(f"meterhouse.{package}.queries")]
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and crosscheck.has_sql(name)
}


@pytest.fixture(scope="module")
def archives(sample_dir, awkward_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, archives):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(name: str, archive: str):
        result = QUERIES[name](spark.newSession(), archives[archive])
        return result, result.toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, archives, name, archive):
    expected = run_sql(archives[archive], crosscheck.sql(name))
    assert expected.num_rows > 0
    _, actual = results[name, archive].result()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("archive", ["sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cartesian_joins_or_python_execution(
    results, capsys, name, archive
):
    result, _ = results[name, archive].result()
    result.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD", plan
    )
