"""The corpus pipeline over documents whose extra columns bear names that its stages use."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_pipeline_keeps_own_columns(spark, small, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy(-F.length("text")).first().text
    # A copy of a benchmark item and two equal texts, made up for the test.
    extra = spark.createDataFrame([(900_001, item), (900_002, "Two equal texts"), (900_003, "two equal Texts")], "doc_id long, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True).withColumns(
        {"toxic": F.lit("own"), "Leaks": F.col("doc_id") * 2, "severity": F.lit(None).cast("string")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    mixed = run(spark, str(tmp_path))
    rows = mixed.collect()
    assert rows and mixed.columns == [*docs.columns, "copy"]
    assert all(r.toxic == "own" and r.Leaks == 2 * r.doc_id and r.severity is None for r in rows)
    ids = {r.doc_id for r in rows}
    assert 900_001 not in ids and 900_002 not in ids
