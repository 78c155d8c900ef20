"""Test that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from halfstar.cli import find_jobs
from tests.helpers import assert_matches_sql

JOBS = find_jobs()


def get_sql_definition(name):
    """Return the constant named after the job in its sibling ``_sql`` module, or None if absent."""
    sql_module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    """Run the selected comparisons concurrently, as small jobs spend most of their time waiting."""
    data_dirs = {"usual": small_dir, "odd": odd_dir}

    def compare_with_sql(name, dataset):
        assert_matches_sql(
            JOBS[name](spark, data_dirs[dataset]),
            data_dirs[dataset],
            get_sql_definition(name),
        )

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in module_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_sql_definition(name)])
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
