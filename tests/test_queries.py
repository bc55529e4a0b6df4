"""Test each predefined query against its DuckDB reference SQL."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from tests.odd_rows import generate_edge_case_tables
from tests.rows import make_arrow_table
from wardclock import queries, schema

TABLE_SCHEMAS = {
    "ed_export": schema.RAW,
    "submission_feed": schema.FEED,
    "legacy_lines": schema.DUMP_LINES,
    "export_files": schema.DELIVERED_FILES,
    "hospital_aliases": schema.ALIASES,
    "indicator_labels": schema.LABELS,
    "hospital_months": schema.MART,
}

MODULES = [
    import_module(f"{queries.__name__}.{info.name}")
    for info in pkgutil.iter_modules(queries.__path__)
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in MODULES
    if module.__name__.endswith("_sql") and hasattr(module, name.upper())
}

# Together, these queries cover every code path that depends on table size.
SIZE_SENSITIVE = (
    "published_mart_merge",
    "dashboard_hospital_ranking",
    "dashboard_slicers",
    "dim_hospital",
    "peer_benchmark",
    "stream_fact_upsert",
)


def pytest_generate_tests(metafunc):
    if "chosen" in metafunc.fixturenames:
        metafunc.parametrize(
            "chosen",
            QUERIES if metafunc.config.getoption("thorough") else SIZE_SENSITIVE,
        )


@pytest.fixture(scope="module")
def odd_folder(data_dir, tmp_path_factory):
    """A directory containing the smallest sample tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        edge_cases = make_arrow_table(TABLE_SCHEMAS[name], rows)
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(table_schema, []), folder / f"{name}.parquet")
    return str(folder)


def check(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, connect_duckdb(folder), SQL_STATEMENTS[name])
    return result_df


@pytest.fixture(scope="module")
def checked(request, spark, odd_folder):
    """A `check` future for each selected query. Planning time dominates small queries, so four run concurrently."""
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, odd_folder) for name in names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(checked, name):
    assert not checked[name].result().isEmpty()


def test_large_table_plans_return_same_rows(spark, odd_folder, as_if_large, chosen):
    assert not check(spark, chosen, odd_folder).isEmpty()


def test_query_handles_empty_tables(spark, empty_folder, chosen):
    result_df = check(spark, chosen, empty_folder)
    assert chosen in SQL_STATEMENTS or result_df.isEmpty()
