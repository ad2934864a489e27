"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from salesward import jobs
from salesward.operators.quality import LoadRejected
from salesward.plans.reference_sql import BY_QUERY
from tests.compare import differences, duck_connection, rows_of_duck, rows_of_spark

REJECTED_ON_BAD_INPUT = {"build_reps_dim", "load_star_schema"}


def _check(spark, folder, name):
    con = duck_connection(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(con, BY_QUERY[name])
    assert got == want, differences(got, want)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_small_tables(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_tables_with_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    if name in REJECTED_ON_BAD_INPUT:
        with pytest.raises(LoadRejected) as err:
            getattr(jobs, name)(spark, folder).collect()
        assert err.value.problems
        return
    _check(spark, folder, name)
