"""Damage planted in a replica is found, and nothing else."""

from pyspark.sql import functions as F

from heliograph.llm.fixity import archived, damaged


def test_planted_damage_is_located(spark):
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", "é" * (i * 37 % 900)) for i in range(2500)] + [(7, None, None), (7, None, None)], "page_id long, url string, html string")
    records = archived(pages).cache()
    ends = {(r.file, r.offset + r.length) for r in records.collect()}
    assert all(r.offset == 0 or (r.file, r.offset) in ends for r in records.collect())
    assert damaged(records, records).count() == 0
    at = {(r.file, r.offset): r.page_id for r in records.collect()}
    other = records.where("page_id != 1500").withColumn("record", F.when(F.col("page_id").isin(3, 2400), F.lit("damaged")).otherwise(F.col("record")))
    found = {(at[(r.file, r.offset)], r.state) for r in damaged(records, other).collect()}
    assert found == {(3, "changed"), (2400, "changed"), (1500, "missing")}
    assert {r.state for r in damaged(other, records).where("state != 'changed'").collect()} == {"extra"}
    assert damaged(records.limit(0), records.limit(0)).count() == 0
