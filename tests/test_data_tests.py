"""The suite runner stores each test's failing rows and counts them as stored."""

import json
import logging

from pyspark.sql import functions as F

from paddock.plans import data_tests as DT
from paddock.plans import queries as Q


def _tables(spark):
    facts = spark.createDataFrame(
        [(1, "k1", 3), (2, None, 25), (3, "k9", 0), (3, "k1", None)],
        "id int, race_key string, pos int")
    races = spark.createDataFrame([("k1",), ("k2",), ("k2",)], "race_key string")
    return {"facts": facts, "races": races}


SUITE = (
    DT._nn("facts", "race_key") + DT._uq("facts", "id") + DT._rng("facts", "pos", 1, 20)
    + DT._rel("facts", "race_key", "races", "race_key") + DT._uq("races", "race_key")
    + [("facts", "pos", "accepted_values", [3, 25])]
    + DT._expr("facts", "pos_small", "pos < 10")
    + DT._nn("facts", "no_such_column") + DT._nn("no_such_table", "id")
)


def test_failing_rows_stored_per_test(spark, tmp_path, caplog):
    path = str(tmp_path / "failures")
    with caplog.at_level(logging.WARNING, logger=DT.__name__):
        out = DT.run_suite(spark, _tables(spark), SUITE, failures_path=path)
    # Absent columns and tables are reported while the suite is planned.
    assert "not_null_facts_no_such_column" in caplog.text
    assert "not_null_no_such_table_id" in caplog.text
    got = {r.test_name: r.failures for r in out.collect()}
    assert got == {
        "not_null_facts_race_key": 1,
        "unique_facts_id": 1,
        "accepted_range_facts_pos": 2,
        "relationships_facts_race_key__race_key__races": 1,
        "unique_races_race_key": 1,
        "accepted_values_facts_pos": 1,
        "pos_small_facts": 1,
        "not_null_facts_no_such_column": None,
        "not_null_no_such_table_id": None,
    }
    stored = spark.read.parquet(path)
    details = {(r.test_name, r.detail) for r in stored.collect()}
    assert ("not_null_facts_race_key", json.dumps({"id": 2, "pos": 25},
                                                  separators=(",", ":"))) in details
    assert ("relationships_facts_race_key__race_key__races", '{"from_field":"k9"}') in details
    assert ("unique_facts_id", '{"value":"3","n_records":2}') in details
    assert ("accepted_values_facts_pos", '{"value":"0","n_records":1}') in details
    assert stored.groupBy("test_name").count().count() == 7


def test_tables_are_read_twice_however_many_tests(spark, tmp_path):
    stored = {}
    for name, df in _tables(spark).items():
        df.write.parquet(str(tmp_path / name))
        stored[name] = spark.read.parquet(str(tmp_path / name))
    suite = SUITE + DT._uq("facts", "race_key", "pos") + DT._rel("facts", "pos", "facts", "id")
    plan = DT.run_suite(spark, stored, suite)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3


def test_every_orphan_is_a_row(spark):
    # Keys with more orphans than one block of rows, repeated and NULL keys on both sides.
    children = spark.range(20_001).selectExpr("'x' as key").union(spark.createDataFrame(
        [("y",), ("y",), ("k",), ("k",), (None,)], "key string"))
    parents = spark.createDataFrame([("k",), ("k",), (None,), ("z",)], "key string")
    suite = DT._rel("children", "key", "parents", "key") + DT._uq("children", "key") + DT._uq("parents", "key")
    got = {r.test_name: r.failures for r in
           DT.run_suite(spark, {"children": children, "parents": parents}, suite).collect()}
    assert got == {"relationships_children_key__key__parents": 20_003, "unique_children_key": 3,
                   "unique_parents_key": 1}


def test_clean_tables_store_nothing(spark, tmp_path):
    clean = {"facts": spark.createDataFrame([(1, "k1", 3)], "id int, race_key string, pos int"),
             "races": spark.createDataFrame([("k1",)], "race_key string")}
    suite = SUITE[:5]
    out = DT.run_suite(spark, clean, suite, failures_path=str(tmp_path / "f"))
    assert all(r.passed for r in out.collect())


def test_dimension_overwrites_its_table(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    first = Q.build_dim_trainers(spark, small, warehouse_path=wh)
    n = first.count()
    again = Q.build_dim_trainers(spark, small, warehouse_path=wh)
    assert again.count() == n
    assert spark.read.parquet(f"{wh}/dim_trainers").count() == n
    assert again.where(F.col("trainer_key").isNull()).count() == 0
