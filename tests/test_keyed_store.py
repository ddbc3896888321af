from pyspark.sql import functions as F

from footfall.operators import keyed as K
from footfall.plans import keyed, reference_sql
from tests.oracle import assert_same, duck_connection


def test_a_narrow_range_lies_in_few_files(spark, tmp_path):
    table = K.store_by_key(spark.range(10_000).selectExpr("9999 - id AS id", "id AS v"), "id", f"{tmp_path}/t", 20)
    files = table.groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()
    assert len(files) == 20 and sum(f.low < 110 and f.high >= 100 for f in files) <= 2
    found = K.range_scan(table, "id", 100, 110, ["v"])
    assert "GreaterThanOrEqual(id,100)" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in found.collect()) == list(range(100, 110))


def test_range_scan_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_dir}/{folder}"
        assert assert_same(keyed.key_range_scan(spark, base), duck_connection(base), reference_sql("key_range_scan")) > 0
