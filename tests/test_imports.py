"""Incremental imports, keyed tables after a failed read, upsert statements and dense ids."""
import pytest
from pyspark.sql import functions as F

from footfall.operators import warehouse as W
from footfall.operators.recommend import dense_ids
from footfall.plans import warehouse as plan
from footfall.streaming.keyed_changes import apply_changes, current_rows


@pytest.mark.parametrize("bounds", [(), ("2026-01-02",), ("2026-01-01", "2026-01-02", "2026-01-03")])
def test_viewers_do_not_depend_on_run_bounds(spark, tmp_path, bounds):
    rows = [(1, "F", "1", None, "x", "2025-12-31 10:00:00"), (1, "F", "2", None, "x", "2025-12-31 20:00:00"),
            (1, "F", "2", None, "x", "2025-12-31 20:00:00"), (2, "M", None, 30, "x", "2026-01-01 01:00:00"),
            (2, "M", None, None, None, "2026-01-02 23:00:00"), (3, "M", "9", 1, "y", "2026-01-03 00:00:00")]
    df = spark.createDataFrame(rows, "viewer_id long, gender string, zip_code string, age int, occupation string, t string")
    df = df.select("*", F.to_timestamp("t").alias("last_modified")).drop("t")
    df.write.parquet(f"{tmp_path}/viewer_rows.parquet")
    got = plan.viewer_merge(spark, str(tmp_path), bounds).select(*W.VIEWER_COLUMNS)
    want = W.latest_viewers(df).select(*W.VIEWER_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_failed_read_leaves_the_keyed_table_as_it_is(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrame

    schema = "k int, v string, op string, seq int"

    def run(rows, n):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/{n}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        apply_changes(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint", "k", ["v"], "seq", ["v"], buckets=2).awaitTermination()

    def held():
        return sorted(map(tuple, current_rows(spark.read.parquet(f"{tmp_path}/table"), "k", ["v"]).collect()))

    run([(i, "a", "put", 1) for i in range(9)], 0)
    before = held()
    with monkeypatch.context() as m:
        def broken(self, eager=True):
            raise OSError("the table cannot be read")
        m.setattr(type(spark.range(1)), "checkpoint", broken)
        with pytest.raises(Exception, match="cannot be read"):
            run([(1, "b", "put", 2)], 1)
    assert isinstance(spark.range(1), DataFrame) and held() == before and len(before) == 9
    run([(2, "c", "put", 3)], 2)
    assert dict(held()) == dict(before) | {1: "b", 2: "c"}


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_ids_are_ranks(spark, parts):
    values = [2 ** 40, -5, 7, 7, None, *range(100, 1100, 3)]
    got = dense_ids(spark.createDataFrame([(v,) for v in values], "v long").repartition(parts), "v", "i").collect()
    assert {r.v: r.i for r in got} == {v: i for i, v in enumerate(sorted({v for v in values if v is not None}))}
