"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from cardsift.operators.cleaning import get_card_payments
from cardsift.operators.features import with_card_features
from cardsift.plans import cards, incremental, risk, scorers, summaries
from cardsift.session import overridden
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_card_feed
from cardsift.streaming.feed import deduplicate_within_arrow_batches
from tests.comparing import get_physical_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        summaries.class_counts,
        summaries.fraud_summary_by_hour,
        summaries.fraud_summary_by_user,
        summaries.kpi_summary,
        summaries.approx_unique_cards,
        cards.card_feature_snapshot,
        risk.risky_card_backtest,
        scorers.classification_metrics,
        incremental.daily_fraud_restatement,
    ],
)
def test_reports_prune_component_columns_and_avoid_python_udfs_and_forced_broadcasts(
    spark, small_tables, query
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(query(spark, small_tables))
    assert "ReadSchema" in plan
    assert not re.search(r"ReadSchema: .*v1:|Cartesian|Broadcast|Python", plan)


@pytest.mark.parametrize(
    "query",
    [risk.top_risky_cards, summaries.hour_of_day_profile, summaries.peak_fraud_periods],
)
def test_count_reports_prune_amount_column(spark, small_tables, query):
    assert "amount" not in get_physical_plan(query(spark, small_tables))


def test_both_card_features_share_one_shuffle_and_one_sort(spark, small_tables):
    plan = get_physical_plan(
        with_card_features(
            materialize(
                get_card_payments(read_card_feed(spark, small_tables), "amount")
            )
        )
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Sort"),
        count_plan_nodes(plan, "Window"),
    ) == (1, 1, 1)


def test_retries_are_deduplicated_without_shuffle_and_only_ids_are_sent_to_python(
    spark,
):
    retries_df = spark.range(0, 6000, numPartitions=2).selectExpr(
        "id % 3 AS id", "id % 3 * 1.5D AS amount"
    )
    deduplicated_df = deduplicate_within_arrow_batches(retries_df)
    plan = get_physical_plan(deduplicated_df)
    assert (
        count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "MapInArrow") == 0
    )
    assert re.search(r"is_first_in_batch\(\(id#\d+L % 3\)\)", plan)
    assert sorted(deduplicated_df.collect()) == sorted(
        [(0, 0.0), (1, 1.5), (2, 3.0)] * 2
    )
