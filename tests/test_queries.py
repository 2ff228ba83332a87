"""Test every query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from kerbside.queries.index import all_queries
from kerbside.sources.dataset import TABLES, get_table_path
from tests import awkward
from tests.support import assert_same_rows, connect_duckdb, write_parquet

QUERIES = all_queries()

GUIDE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()

# These queries have no reference SQL because they sample, approximate, train models, iterate to
# convergence or measure files. Each has its own tests.
WITHOUT_SQL = {
    "approx_busy_services",
    "approx_distinct_vehicles",
    "approx_speed_quantiles",
    "cell_flow_rank",
    "cluster_service_profiles",
    "fleet_levels",
    "forecast_moving_buses",
    "incremental_history_runs",
    "infer_missing_service",
    "live_congestion",
    "live_map_sample",
    "next_day_forecast",
    "predict_next_motion",
    "predict_road_speed",
    "route_shapes",
    "sample_positions",
    "service_headways",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def datasets(samples, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, schema in TABLES.items():
        write_parquet(get_table_path(empty_dir, table), [], schema)
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward.write_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def outcomes(spark, datasets, request):
    """Run the selected queries concurrently, since small queries leave most cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, datasets[dataset])
        rows = [tuple(row) for row in result_df.collect()]
        return (
            result_df.columns,
            rows,
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, dataset, datasets, outcomes):
    columns, rows, plan = outcomes.pop((name, dataset)).result()

    doc_entry = next(line for line in GUIDE if line.startswith(f"| `{name}` |"))
    assert doc_entry.endswith(f"| {', '.join(columns)} |")
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert rows or dataset == "empty"
    if name in WITHOUT_SQL:
        empty_result = (
            [(run, 0, 0, 0, 0, 0) for run in range(1, 6)] if "run_no" in columns else []
        )
        assert rows == empty_result or dataset != "empty"
        return
    expected = connect_duckdb(datasets[dataset]).execute(get_reference_sql(name))
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())


def test_only_exempt_queries_lack_reference_sql():
    assert {name for name in QUERIES if get_reference_sql(name) is None} == WITHOUT_SQL
