import pytest

from footfall.plans import live as plan


def test_metric_history_is_newest_first(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = plan.metric_history(spark, base, n=5).collect()
    ticks = [r["tick_end"] for r in rows]
    assert len(rows) == 5 and ticks == sorted(ticks, reverse=True)
    assert all(r["row_key"].startswith("C.") for r in rows)
