"""Each check must report planted violations and pass clean rows."""

import datetime as dt

from paddock.operators import quality as Q


def test_row_checks(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, " "), (2, None, 25, "x"), (3, "c", None, ""), (4, "c", 0, None)],
        "id int, name string, pos int, txt string")
    assert sorted(tuple(r) for r in Q.not_null(df, ["name", "pos"]).collect()) == \
        [(2, "name"), (3, "pos")]
    assert [r.id for r in Q.accepted_range(df, "pos", 1, 20).collect()] == [2, 4]
    assert sorted(r.id for r in Q.not_empty_string(df, "txt").collect()) == [1, 3]
    assert [tuple(r) for r in Q.unique(df, "name").collect()] == [("c", 2)]
    assert [r.id for r in Q.expression_is_true(df, "pos >= 1").collect()] == [4]
    assert [tuple(r) for r in Q.accepted_values(df, "name", ["a"]).collect()] == [("c", 2)]


def test_group_checks(spark):
    a = spark.createDataFrame([("t", 1), ("t", 1), ("u", 2)], "k string, n int")
    b = spark.createDataFrame([("t", 1), ("v", 3)], "k string, n int")
    rc = {tuple(r) for r in Q.equal_rowcount(a, b, ["k"]).collect()}
    assert rc == {("t", 2, 1), ("u", 1, 0), ("v", 0, 1)}
    fr = {tuple(r) for r in Q.fewer_rows_than(a, b, ["k"]).collect()}
    assert fr == {("t", 2, 1), ("u", 1, 0)}
    eq = {tuple(r) for r in Q.equality(a, b, ["k", "n"]).collect()}
    assert eq == {("a", "u", 2), ("b", "v", 3)}
    card = {tuple(r) for r in Q.cardinality_equality(a, "k", b, "k").collect()}
    assert card == {("a", "t", 2), ("a", "u", 1), ("b", "t", 1), ("b", "v", 1)}
    nc = spark.createDataFrame([("x", "Dirt"), ("x", "Dirt"), ("y", "Dirt"), ("y", "Turf"),
                                ("z", None)], "g string, s string")
    assert [tuple(r) for r in Q.not_constant(nc, "s", ["g"]).collect()] == [("x", "Dirt")]
    assert [tuple(r) for r in Q.at_least_one(nc, "s", ["g"]).collect()] == [("z", 1)]


def test_ranges_and_sequences(spark):
    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    runs = spark.createDataFrame(
        [("r1", "s", t, t + 2 * h), ("r2", "s", t + h, t + 3 * h), ("r3", "s", t + 5 * h, t + 4 * h),
         ("r4", "s", t + 6 * h, t + 6 * h), ("r5", "s", t + 7 * h, t + 8 * h)],
        "id string, spider_name string, started_at timestamp_ntz, finished_at timestamp_ntz")
    bad = {(r.id, r.reason) for r in
           Q.mutually_exclusive_ranges(runs, "started_at", "finished_at", ["spider_name"],
                                       ["started_at", "id"]).collect()}
    assert bad == {("r1", "overlap"), ("r3", "inverted")}
    seq = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("b", 3)], "g string, n int")
    out = [(r.g, r.n, r.previous_value) for r in Q.sequential_values(seq, "n", ["g"]).collect()]
    assert out == [("a", 4, 2)]


def test_gaps_between_ranges(spark):
    ranges = spark.createDataFrame([(1, 0, 2), (2, 2, 4), (3, 5, 5), (4, 6, 8)], "id int, a int, b int") \
        .selectExpr("id", "'x' as g", *[f"timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, {c}) as {c}" for c in "ab"])

    def reasons(**options):
        return {(r.id, r.reason) for r in Q.mutually_exclusive_ranges(ranges, "a", "b", ["g"], **options).collect()}

    assert reasons() == set()
    assert reasons(gaps="required") == {(1, "overlap")}
    assert reasons(gaps="not_allowed") == {(2, "gap"), (3, "gap")}
    assert reasons(zero_length=False) == {(3, "zero_length")}


def test_sequences_of_times(spark):
    months = spark.createDataFrame([("a", dt.datetime(2024, m, 1)) for m in (1, 2, 4)], "g string, t timestamp_ntz")
    assert [r.t.month for r in Q.sequential_values(months, "t", ["g"], unit="MONTH").collect()] == [4]
    assert [r.t.month for r in Q.sequential_values(months, "t", ["g"], 2, "MONTH").collect()] == [2]


def test_recency_by_date(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 30, 9),)], "ts timestamp_ntz")
    as_of = dt.datetime(2025, 12, 31, 12)
    assert Q.recency(df, "ts", as_of=as_of).count() == 1
    assert Q.recency(df, "ts", as_of=as_of, ignore_time=True).count() == 0


def test_recency_and_proportion(spark):
    df = spark.createDataFrame([("x", dt.datetime(2025, 12, 31, 12)), ("y", dt.datetime(2025, 6, 1)),
                                ("y", None)], "g string, ts timestamp_ntz")
    stale = [r.g for r in Q.recency(df, "ts", ["g"], dt.datetime(2026, 1, 1)).collect()]
    assert stale == ["y"]
    prop = [(r.g, r.proportion) for r in Q.not_null_proportion(df, "ts", 0.99, 1.0, ["g"]).collect()]
    assert prop == [("y", 0.5)]


def test_equality_by_digest(spark):
    schema = "k string, n string, list array<string>, x double"
    rows = [(str(i), None if i % 3 else "n", [None, str(i)], 0.0) for i in range(500)]
    a = spark.createDataFrame(rows, schema)
    cols = a.columns
    assert Q.equality(a, spark.createDataFrame(rows[::-1], schema), cols).count() == 0
    # Repeated rows and the sign of zero make no difference; where nulls stand does.
    same = rows + rows[:7] + [("0", "n", [None, "0"], -0.0)]
    assert Q.equality(a, spark.createDataFrame(same, schema), cols).count() == 0
    moved = [(None, "1", [None, "1"], 0.0), ("2", None, ["2", None], 0.0)]
    got = Q.equality(a, spark.createDataFrame(rows[:1] + moved + rows[3:], schema), cols).collect()
    assert sorted((r.side, r.k or "", r.list) for r in got) == [
        ("a", "1", [None, "1"]), ("a", "2", [None, "2"]), ("b", "", [None, "1"]), ("b", "2", ["2", None])]
    assert Q.equality(a.where("false"), a, cols).count() == 500
