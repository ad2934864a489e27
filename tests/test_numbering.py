"""Load-order numbering: exact, gap-free and independent of partitioning."""

import random

from pyspark.sql import functions as F

from salesward.operators.numbering import (
    number_by_position, number_in_place, number_kinds, number_rows, number_within_groups, ranks_at,
)


def _rows(n_files=7, hot=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for f in range(n_files):
        size = hot if f == 2 else rng.randint(0, 40)
        positions = rng.sample(range(1, 10 * size + 2), size) if size else []
        rows += [(f"file-{f:02d}.xml", p, rng.choice(["a", "b", None])) for p in positions]
    return rows


def test_matches_brute_force_under_any_partitioning(spark):
    rows = _rows()
    expected = {(f, p): i + 1 for i, (f, p, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    df = spark.createDataFrame(rows, "src_file string, src_pos bigint, v string")
    for parts in (1, 3, 16):
        shuffled = df.repartition(5, "v")  # input straight out of a shuffle
        got = {(r.src_file, r.src_pos): r.n for r in number_rows(shuffled, ["src_file", "src_pos"], "n", num_partitions=parts).collect()}
        assert got == expected


def test_start_offset_and_no_gaps(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(100)], "src_file string, src_pos bigint")
    ids = sorted(r.n for r in number_rows(df, ["src_file", "src_pos"], "n", start=501).collect())
    assert ids == list(range(501, 601))


def test_empty_input(spark):
    df = spark.createDataFrame([], "src_file string, src_pos bigint")
    assert number_rows(df, ["src_file", "src_pos"], "n").count() == 0


def test_within_groups(spark):
    rows = [(g, v, f"n{v}") for g in (2020, 2021, 0) for v in range(50 if g == 2021 else 5)]
    df = spark.createDataFrame(rows, "g int, v int, name string")
    got = number_within_groups(df, ["g"], ["v", "name"], "pos", num_partitions=7)
    assert got.where(F.col("pos") != F.col("v") + 1).count() == 0
    assert got.count() == len(rows)


def test_position_numbering_matches_brute_force(spark):
    rows = _rows(seed=11)
    expected = {(f, p): i + 7 for i, (f, p, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    df = spark.createDataFrame(rows, "src_file string, src_pos bigint, v string").repartition(3, "v")
    for chunk in (1, 37, 1 << 16):
        got = number_by_position(df, ["src_file"], "src_pos", "n", start=7, chunk_positions=chunk)
        assert {(r.src_file, r.src_pos): r.n for r in got.collect()} == expected


def test_position_numbering_plan_is_deterministic(spark):
    df = spark.createDataFrame(_rows(seed=3), "src_file string, src_pos bigint, v string")
    plan = number_by_position(df, ["src_file"], "src_pos", "n")._jdf.queryExecution().optimizedPlan().toString()
    assert "monotonically_increasing_id" not in plan and "rand" not in plan.lower().replace("range", "")


def test_kinds_are_numbered_apart_in_one_pass(spark):
    rows = _rows(seed=4)
    df = spark.createDataFrame(rows, "src_file string, src_pos bigint, v string").repartition(3, "v")
    kinds = {"n": (F.col("v") == "a", 1), "m": (F.col("src_file") > "file-03", 50)}
    found = {(r.src_file, r.src_pos): (r.n, r.m) for r in number_kinds(df, ["src_file"], "src_pos", kinds, 64).collect()}
    n, m = 0, 49
    for file, pos, v in sorted(rows, key=lambda r: r[:2]):
        n, m = n + (v == "a"), m + (file > "file-03")
        assert found[file, pos] == (n if v == "a" else None, m if file > "file-03" else None)


def test_rows_numbered_in_place_are_not_shuffled(spark):
    """Files without gaps, with gaps and with one position twice."""
    whole = [(f"a{f}", p) for f in range(4) for p in range(3, 150 + f)]
    for rows in (whole, whole + [("b", 2 * p) for p in range(90)] + [("c", p) for p in (1, 1, 3)] + _rows_of_one_position()):
        df = spark.createDataFrame(rows, "src_file string, src_pos bigint").repartition(3)
        for chunk in (7, 64, 1 << 16):
            numbered = number_in_place(df, ["src_file"], "src_pos", "n", chunk)
            got = sorted((r.n, r.src_file, r.src_pos) for r in numbered.collect())
            assert got == [(i + 1, *row) for i, row in enumerate(sorted(rows))]
            if rows is whole:
                assert "Window" not in numbered._jdf.queryExecution().optimizedPlan().toString()


def _rows_of_one_position():
    return [(f"d{i}", i) for i in range(5)]


def test_ranks_of_a_few_among_all(spark):
    numbers = sorted(random.Random(8).sample(range(1000), 400)) + [1023, 1024, 1087]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    few = df.where("n % 3 = 0 or n > 1000")
    got = {r.n: r.rank for r in ranks_at(few, df, "n", "rank").collect()}
    assert got == {n: i + 1 for i, n in enumerate(numbers) if n % 3 == 0 or n > 1000}
