"""The index of stored hashes: what it reads, how it catches up, and loads that use it."""

import hashlib

from pyspark.sql import functions as F

from paddock.sources import tables as T
from paddock.sources.hash_index import HashIndex
from paddock.sources.ingest import load_items


def _hash(number):
    return hashlib.sha256(str(number).encode()).hexdigest()


def _table(spark, numbers):
    return spark.createDataFrame([(i, _hash(i)) for i in numbers], "id long, data_hash string")


def test_lookup_reads_only_matching_prefixes(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path / "index"))
    assert index.catch_up(_table(spark, [])) == 0
    assert index.unknown(_table(spark, [1])).count() == 1
    assert index.catch_up(_table(spark, range(1, 2001))) == 2000
    asked = _table(spark, [5, 6, 5000])
    assert [r.id for r in index.unknown(asked).collect()] == [5000]
    prefixes = {_hash(i)[:2] for i in (5, 6, 5000)}
    read = index.hashes(sorted(prefixes)).select(F.input_file_name().alias("file")).distinct().collect()
    assert {r.file.split("prefix=")[1][:2] for r in read} == prefixes


def test_index_catches_up_and_merges(spark, tmp_path):
    path = str(tmp_path / "index")
    index = HashIndex(spark, path, merge_after=2)
    for end in (10, 20, 20, 30, 40):            # nothing new the third time
        assert index.catch_up(_table(spark, range(1, end + 1))) == end
    assert [name for _, name in index.parts] == ["full=2", "add=3"]
    again = HashIndex(spark, path, merge_after=2)
    assert sorted(r.id for r in again.hashes().collect()) == list(range(1, 41))
    assert again.last_id() == 40 and again.unknown(_table(spark, range(1, 42))).first().id == 41


def test_load_with_index_equals_load_without(spark, small, tmp_path):
    items, paths = T.crawl_items(spark, small), [str(tmp_path / name) for name in ("plain", "indexed")]
    for path in paths:
        T.envelope(spark, small).write.parquet(path)
    plain = load_items(items, paths[0])["rows"]
    index = str(tmp_path / "index")
    half = load_items(items.where("item_id % 2 = 0"), paths[1], index_path=index)["appended"]
    rest = load_items(items.where("item_id % 2 = 1"), paths[1], index_path=index)["appended"]
    assert half and half + rest == plain.count()
    assert load_items(items, paths[1], index_path=index)["appended"] == 0
    known = [spark.read.parquet(path) for path in paths]
    assert {r.data_hash for r in known[0].collect()} == {r.data_hash for r in known[1].collect()}
    assert known[1].select("id").distinct().count() == known[1].count()
