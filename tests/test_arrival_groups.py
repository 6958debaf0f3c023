"""How much of a busy card one Python worker holds."""

from __future__ import annotations

from pyspark.sql.functions import count, count_if, expr

from cardsift.operators import arrival, ordering
from cardsift.operators.rolling import Lookback


def test_a_workers_group_stays_small_however_large_a_cores_share_is(spark, monkeypatch):
    whole_groups = arrival._whole_groups

    def small_groups(batches):
        for groups in whole_groups(batches):
            if groups.num_rows > 140_000:
                raise AssertionError("A worker holds too many rows.")
            yield groups

    for module in (arrival, ordering):
        monkeypatch.setattr(module, "task_rows", lambda *_: 1_000_000)
    monkeypatch.setattr(arrival, "_whole_groups", small_groups)
    rows = spark.range(160_000).selectExpr(
        "id", "'busy' AS card", "timestamp_micros(id) AS transaction_ts", "1L AS n"
    )
    sums = arrival.with_point_in_time_sums(
        rows, "card", {"n": Lookback(49_999)}, ["id"]
    )
    right = count_if(expr("n = least(id + 1, 50000)"))
    assert tuple(sums.agg(count("*"), right).first()) == (160_000, 160_000)
