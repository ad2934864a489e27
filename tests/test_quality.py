"""Key and foreign-key checks report violations without rejecting rows by themselves."""

import pytest

from salesward.operators.quality import Check, LoadRejected, assert_loadable, primary_key_violations


def test_primary_key_violations_treat_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k bigint, v string")
    got = {r.k: r.rows for r in primary_key_violations(df, ["k"]).collect()}
    assert got == {1: 2, None: 2}


def test_assert_loadable_reports_every_row(spark):
    bad = spark.range(30).withColumnRenamed("id", "sale_id")
    with pytest.raises(LoadRejected) as err:
        assert_loadable([Check("bad rows", bad), Check("fine", spark.range(0))])
    count, rows = err.value.problems["bad rows"]
    assert count == 30 and rows.count() == 30 and "fine" not in err.value.problems
