"""Test that incremental jobs produce the same tables regardless of batch boundaries, reruns or interruptions."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from cardsift.jobs.incremental import (
    CardFeatureUpkeep,
    DailyReport,
    LabelStore,
    RawTableMerge,
)
from cardsift.schema import (
    FEED_SCHEMA,
    LABEL_UPDATE_SCHEMA,
    RAW_SCHEMA,
    AVG_SPEND,
    VELOCITY,
)
from cardsift.sources import growing_tables
from cardsift.sources.growing_tables import VersionedKeyedTable, PartitionUpsertTable
from cardsift.sources.tables import create_small_dataframe
from tests.faults import stopping
from tests.rows import (
    DAY,
    HOUR,
    at,
    collect_by_key,
    create_dataframe,
    label_update,
    payment,
    raw_row,
)


def list_partition_files(folder, day):
    return set((folder / "data" / f"date={at(day * DAY).date()}").glob("*.parquet"))


def test_daily_report_handles_batches_with_same_load_time_without_rewriting_other_dates(
    spark, tmp_path
):
    same_load_time_rows = [
        payment(i, DAY + i, amount=float(i), arrived=3 * DAY) for i in (2, 3, 4)
    ]
    rows = [payment(1, HOUR), *same_load_time_rows]
    report = DailyReport(spark, str(tmp_path))
    assert report.run(create_dataframe(spark, rows[:2], FEED_SCHEMA))
    first_day_files = list_partition_files(tmp_path, 0)
    assert report.run(create_dataframe(spark, rows[:3], FEED_SCHEMA))
    assert report.run(create_dataframe(spark, rows * 2, FEED_SCHEMA))
    assert not report.run(create_dataframe(spark, rows, FEED_SCHEMA))

    assert collect_by_key(
        report.result(), "date", "total_transactions", "avg_amount", "late_transactions"
    ) == {
        at(0).date(): (1, 10.0, 0),
        at(DAY).date(): (3, 3.0, 3),
    }
    assert first_day_files and list_partition_files(tmp_path, 0) == first_day_files


@pytest.mark.parametrize(
    ("step", "afterwards"),
    [("write_folder", True), ("write_partitions", False), ("write_partitions", True)],
)
def test_interrupted_merge_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, step, afterwards
):
    rows = [
        raw_row(5, load=1),
        raw_row(6, None, load=1),
        raw_row(2, load=2),
        raw_row(7, None, load=2),
    ]
    RawTableMerge(spark, str(tmp_path)).run(
        create_dataframe(spark, rows[:2], RAW_SCHEMA)
    )
    with stopping(growing_tables, step, afterwards=afterwards):
        RawTableMerge(spark, str(tmp_path)).run(
            create_dataframe(spark, rows, RAW_SCHEMA)
        )

    resumed = RawTableMerge(spark, str(tmp_path))
    resumed.run(create_dataframe(spark, rows, RAW_SCHEMA))
    assert collect_by_key(resumed.result(), "id", "copies", "raw_loaded_at") == {
        2: (2, at(2 * DAY)),
        6: (2, at(DAY)),
    }


def test_late_payment_recomputes_only_following_week(spark, tmp_path):
    on_time = [payment(day, day * DAY, amount=10.0 * day) for day in (1, 3, 9, 12)]
    late = payment(2, 2 * DAY, amount=50.0, arrived=13 * DAY)
    updater = CardFeatureUpkeep(spark, str(tmp_path))
    updater.run(
        create_dataframe(spark, [*on_time, payment(99, 3 * DAY, "other")], FEED_SCHEMA)
    )
    unaffected_files = list_partition_files(tmp_path, 1) | list_partition_files(
        tmp_path, 12
    )
    updater.run(create_dataframe(spark, [late], FEED_SCHEMA))

    features = collect_by_key(updater.result(), "id", VELOCITY, AVG_SPEND)
    assert features == {
        1: (1, 0.0),
        2: (2, 10.0),
        3: (2, 30.0),
        9: (1, 40.0),
        12: (1, 90.0),
        99: (1, 0.0),
    }
    assert len(unaffected_files) == 2 and all(
        path.exists() for path in unaffected_files
    )


def test_out_of_order_load_is_merged_exactly_once(spark, tmp_path):
    rows = [
        raw_row(5, load=1),
        raw_row(7, 9.0, load=8),
        raw_row(2, load=1),
        raw_row(9, 4.0, load=3),
    ]
    merge = RawTableMerge(spark, str(tmp_path))
    assert [
        merge.run(create_dataframe(spark, batch, RAW_SCHEMA))
        for batch in (rows[:2], rows, rows[2:])
    ] == [True, True, False]
    assert collect_by_key(merge.result(), "id", "copies") == {2: 2, 7: 1, 9: 1}


def test_preserves_other_cards_in_partition_between_two_new_payments(spark, tmp_path):
    existing_rows = [
        payment(i, 9 * DAY, card, amount=50.0) for i, card in enumerate("abc")
    ]
    new_rows = [payment(3, 10 * DAY, "a"), payment(4, DAY, "a", arrived=10 * DAY)]
    updater = CardFeatureUpkeep(spark, str(tmp_path))
    for rows in (existing_rows, existing_rows + new_rows):
        updater.run(create_dataframe(spark, rows, FEED_SCHEMA))
    assert collect_by_key(updater.result(), "id", AVG_SPEND) == {
        0: 0.0,
        1: 0.0,
        2: 0.0,
        3: 50.0,
        4: 0.0,
    }


@pytest.mark.parametrize("seed", range(2))
def test_card_features_match_full_recompute_with_random_batches_and_delays(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    events = [
        (rng.randrange(120) * DAY // 2, rng.choice("abcd"), float(rng.randrange(100)))
        for _ in range(50)
    ]
    delays = [rng.choice([0, 0, rng.randrange(41)]) * DAY for _ in events]
    rows = [
        payment(i, *event, arrived=event[0] + delays[i])
        for i, event in enumerate(events)
    ]
    rows.sort(key=lambda row: row["raw_loaded_at"])
    updater = CardFeatureUpkeep(spark, str(tmp_path))
    for batch_end in (*sorted(rng.sample(range(30, 50), 3)), 50):
        updater.run(create_dataframe(spark, rows[:batch_end], FEED_SCHEMA))

    def recompute_features(event_time, card, _):
        card_history = [
            (event_time - other_time, amount)
            for other_time, other_card, amount in events
            if other_card == card
        ]
        prior_week_amounts = [
            amount for age, amount in card_history if 1 <= age <= 7 * DAY
        ]
        return sum(0 <= age <= DAY for age, _ in card_history), pytest.approx(
            fmean(prior_week_amounts or [0])
        )

    assert collect_by_key(updater.result(), "id", VELOCITY, AVG_SPEND) == {
        i: recompute_features(*event) for i, event in enumerate(events)
    }


def test_replace_partitions_rejects_unread_partition(spark, tmp_path):
    table = PartitionUpsertTable(spark, str(tmp_path), "id long, part int", "part")
    table.upsert(create_small_dataframe(spark, [(1, 1), (2, 2)], table.schema), ["id"])
    with pytest.raises(Exception, match="partition that was not read: 2"):
        table.replace_partitions(
            ["1"], create_small_dataframe(spark, [(3, 1), (4, 2)], table.schema)
        )
    assert collect_by_key(table.read(), "id", "part") == {1: 1, 2: 2}


def test_keyed_table_keeps_latest_rows_across_compaction_retries_and_empty_batches(
    spark, tmp_path
):
    table, expected = (
        VersionedKeyedTable(
            spark, str(tmp_path), "id long, value long", "id", fold_every=2
        ),
        {},
    )
    for batch_id, keys in enumerate([[1, 2], [2], [], [1, 3], [3], []]):
        batch_df = create_small_dataframe(
            spark, [(key, batch_id) for key in keys], "id long, value long"
        )
        table.upsert(batch_id, batch_df)
        previous_values = collect_by_key(
            table.read_before(batch_id, batch_df), "id", "value"
        )
        assert previous_values == {
            key: expected[key] for key in keys if key in expected
        }
        table.upsert(batch_id, batch_df)
        expected |= dict.fromkeys(keys, batch_id)
    assert collect_by_key(table.read(), "id", "value") == expected
    assert (
        len(list(tmp_path.glob("snapshot-*")))
        == len(list(tmp_path.glob("changes/batch=*")))
        == 2
    )


def test_label_store_ignores_stale_updates_and_defers_unmatched_updates(
    spark, tmp_path
):
    newer_df = create_dataframe(
        spark,
        [label_update(1, 1, 1, day=9), label_update(2, 3, 1, day=4)],
        LABEL_UPDATE_SCHEMA,
    )
    older_df = create_dataframe(
        spark,
        [label_update(3, 1, 0, day=5), label_update(4, 2, None, day=6)],
        LABEL_UPDATE_SCHEMA,
    )
    store = LabelStore(spark, str(tmp_path))
    store.run(
        create_dataframe(spark, [payment(1, None), payment(2, label=None)], FEED_SCHEMA)
    )
    for batch_df in (newer_df, newer_df, older_df):
        store.merge_verdicts(batch_df)
    assert collect_by_key(
        store.result(), "id", "original_class", "class", "update_id"
    ) == {1: (0, 1, 1), 2: (None, 0, None)}
    assert collect_by_key(store.unmatched_verdicts(), "update_id", "id") == {2: 3}

    store.run(create_dataframe(spark, [payment(3, arrived=10 * DAY)], FEED_SCHEMA))
    assert collect_by_key(store.result(), "id", "class") == {1: 1, 2: 0, 3: 1}
    assert store.unmatched_verdicts().isEmpty()
