"""Compare each plan's output with its DuckDB reference query, where one exists."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF
from tests.odd_shop import write_edge_case_tables
from tillhouse.cli import discover_plans

PLANS = discover_plans()

# Events in the edge-case dataset span a daylight saving time transition in this time zone.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def get_reference_sql(name):
    module = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


PLANS_WITH_SQL = sorted(name for name in PLANS if get_reference_sql(name))
PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(PLANS_WITH_SQL))


@pytest.fixture(
    scope="module", params=["sample shop", "odd shop as if large", "empty shop"]
)
def outcomes(request, spark, data_root, tmp_path_factory):
    """Check all plans concurrently on one dataset and return their futures by plan name.

    Each plan runs in its own Spark session.
    """
    spark_conf = {"spark.sql.shuffle.partitions": "3"}
    if request.param == "sample shop":
        data_dir = str(data_root / "sf0.01")
    elif request.param == "empty shop":
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)
    else:
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        spark_conf |= LARGE_DATA_CONF | NON_UTC_CONF

    def check_plan(name):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result = PLANS[name](session, data_dir)
        if name in PLANS_WITH_SQL:
            return assert_matches_sql(result, get_reference_sql(name), data_dir)
        return result.collect()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_plan, name) for name in PLANS}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_reference_sql_returns_only_finite_floats(outcomes, name):
    floats = [
        value
        for row in outcomes[name].result()
        for value in row
        if type(value) is float
    ]
    assert all(abs(value) < float("inf") for value in floats)
