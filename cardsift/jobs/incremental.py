"""Incremental jobs that keep tables up to date by processing only changed data."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsift.functions.clock import MICROS_PER_DAY, offset_to_timestamp, utc_date
from cardsift.functions.labels import LEGITIMATE
from cardsift.operators.cleaning import (
    nullify_non_finite,
    has_card_and_time,
    deduplicate_payments,
)
from cardsift.operators.features import SPEND_LOOKBACK, with_card_features
from cardsift.operators.summaries import fraud_counts, with_fraud_rate
from cardsift.operators.verdicts import decided, verdict, winning_verdicts
from cardsift.schema import (
    LABEL_UPDATE_SCHEMA,
    RAW_SCHEMA,
    AVG_SPEND,
    VALUE_COLUMNS,
    VELOCITY,
    SchemaError,
    schema_of,
)
from cardsift.sources.growing_tables import BatchLog, PartitionUpsertTable
from cardsift.sources.parquet import (
    get_date_partitions_in_range,
    get_partition_values,
    filter_by_keys,
)
from cardsift.sources.scratch import materialize, temporary_scratch


class IncrementalJob(ABC):
    """Incrementally updates a table, partitioned by ``date``, from an append-only source.

    A ledger records the processed ids, partitioned by their ``raw_loaded_at`` date. Each run first compares a digest
    of each load date's ids with the table's bookmark, which scans two columns and shuffles no source rows. Only dates
    that differ are then anti-joined with the ledger. Late-arriving loads are therefore always detected, and a run can
    be interrupted at any point, retried or resumed without double-counting rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType | str
    ) -> None:
        ddl = columns if isinstance(columns, str) else columns.toDDL()
        self.spark = spark
        self.table = PartitionUpsertTable(spark, path, f"{ddl}, date date", "date")
        self._ledger = BatchLog(
            spark, f"{path}/taken", "id long, loaded_on date", "loaded_on"
        )

    @abstractmethod
    def relevant(self, source: DataFrame) -> DataFrame:
        """Select the deduplicated rows and columns the job needs, including ``id``, ``date`` and ``raw_loaded_at``."""

    def changed_dates(self, new_rows: DataFrame) -> list[str]:
        """Return the date partitions that the new rows can affect."""
        return get_partition_values(new_rows, "date")

    @abstractmethod
    def merged(self, existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Merge new and existing rows into the full replacement contents of the ``changed_dates`` partitions."""

    def result(self) -> DataFrame:
        return self.table.read().drop("date")

    def run(self, source: DataFrame) -> bool:
        """Ingest new rows from the source and return whether there were any."""
        bookmark = self.table.bookmark()
        if bookmark and "digests" not in bookmark:
            raise SchemaError(
                f"The table in {self.table.path} has no ledger of its loads; build it in a new folder."
            )
        digests = bookmark.get("digests", {})
        runs = bookmark.get("runs", {})
        loaded_on = utc_date("raw_loaded_at").alias("loaded_on")
        digest = concat_ws("/", count("*"), F.sum(shiftright(xxhash64("id"), 32)))
        source_digests = dict(
            source.groupBy(loaded_on.cast("string")).agg(digest).collect()
        )
        if not (
            load_dates := [
                day for day in source_digests if source_digests[day] != digests.get(day)
            ]
        ):
            return False

        processed_ids = self._ledger.read_batches(
            {run_id for day in load_dates for run_id in runs.get(day, [])}, load_dates
        )
        # This predicate is implied by the date filter below, but unlike it can be pushed down to the scan.
        pushdown_filter = col("raw_loaded_at") >= lit(
            f"{min(load_dates)} 00:00:00Z"
        ).cast("timestamp")
        candidates = self.relevant(
            source.filter(pushdown_filter & loaded_on.cast("string").isin(load_dates))
        )
        with temporary_scratch(self.spark):
            new_rows = materialize(candidates.join(processed_ids, "id", "left_anti"))
            # Only runs listed in the bookmark are committed, so ledger entries from an interrupted run are ignored.
            run_id = time.time_ns()
            affected_dates = self.changed_dates(new_rows)
            self._ledger.append(run_id, new_rows.select("id", loaded_on))
            bookmark = {
                "digests": digests | source_digests,
                "runs": runs
                | {day: [*runs.get(day, []), run_id] for day in load_dates},
            }
            self.table.replace_partitions(
                affected_dates,
                self.merged(self.table.read(affected_dates), new_rows),
                bookmark,
            )
        return bool(affected_dates)


class RawTableMerge(IncrementalJob):
    """Maintains the deduplicated raw table, keeping each transaction's lowest id and its number of ``copies``.

    Duplicates share a timestamp, so a load is merged only with the date partitions that it contains.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, f"{RAW_SCHEMA.toDDL()}, copies long")

    def relevant(self, source: DataFrame) -> DataFrame:
        timestamped = nullify_non_finite(source).withColumn(
            "transaction_ts", offset_to_timestamp()
        )
        return timestamped.select(*RAW_SCHEMA.names, utc_date().alias("date"))

    def merged(self, existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        rows = existing.unionByName(new_rows.withColumn("copies", lit(1)))
        return rows.groupBy("date", *VALUE_COLUMNS).agg(
            F.min("id").alias("id"),
            min_by("raw_loaded_at", "id").alias("raw_loaded_at"),
            F.sum("copies").alias("copies"),
        )


class DailyReport(IncrementalJob):
    """Maintains the daily fraud report. Stores sums and counts, so late payments can be added to their date."""

    _SUMS = (
        "total_transactions",
        "fraud_transactions",
        "late_transactions",
        "amount_count",
        "amount_sum",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = (
            "total_transactions long, fraud_transactions long, late_transactions long, amount_count long, "
            "amount_sum double, max_amount double, min_amount double, avg_amount double, fraud_rate double"
        )
        super().__init__(spark, path, columns)

    def relevant(self, source: DataFrame) -> DataFrame:
        timestamped = source.filter(col("transaction_ts").isNotNull())
        return _with_date(
            deduplicate_payments(
                timestamped, "transaction_ts", "amount", "class", "raw_loaded_at"
            )
        )

    def merged(self, existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        new_totals = new_rows.groupBy("date").agg(
            *fraud_counts(),
            count_if(utc_date("raw_loaded_at") > col("date")).alias(
                "late_transactions"
            ),
            count("amount").alias("amount_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
        )
        daily_totals = (
            existing.unionByName(new_totals, allowMissingColumns=True)
            .groupBy("date")
            .agg(
                *(F.sum(name).alias(name) for name in self._SUMS),
                F.max("max_amount").alias("max_amount"),
                F.min("min_amount").alias("min_amount"),
            )
        )
        return with_fraud_rate(daily_totals).withColumn(
            "avg_amount", try_divide("amount_sum", "amount_count")
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "date",
            "total_transactions",
            "fraud_transactions",
            "avg_amount",
            "max_amount",
            "min_amount",
            "fraud_rate",
            "late_transactions",
        )


class CardFeatureUpkeep(IncrementalJob):
    """Maintains each payment's velocity and average spend, recomputing them when a late payment enters their windows.

    A new payment affects the next seven days, and the affected rows have a seven-day lookback. Only those date
    partitions are read, and only the affected (card, date) pairs within them are recomputed.
    """

    _INPUTS = ("id", "card_id", "transaction_ts", "amount")
    _REACH = SPEND_LOOKBACK.oldest // MICROS_PER_DAY

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schema_of((*self._INPUTS, VELOCITY, AVG_SPEND)))

    def relevant(self, source: DataFrame) -> DataFrame:
        valid_payments = source.filter(has_card_and_time())
        return _with_date(
            deduplicate_payments(
                valid_payments, "card_id", "transaction_ts", "amount", "raw_loaded_at"
            )
        )

    def changed_dates(self, new_rows: DataFrame) -> list[str]:
        return get_date_partitions_in_range(new_rows, 0, self._REACH)

    def merged(self, existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        join_keys = ["card_id", "date"]
        keys_in_range = materialize(
            new_rows.select(*join_keys)
            .distinct()
            .withColumn("ahead", explode(sequence(lit(-self._REACH), lit(self._REACH))))
            .groupBy("card_id", date_add("date", "ahead").alias("date"))
            .agg((F.max("ahead") >= 0).alias("affected"))
        )
        history = self.table.read(
            get_date_partitions_in_range(new_rows, -self._REACH, self._REACH)
        )
        payments = history.select(*self._INPUTS, "date").unionByName(
            new_rows.select(*self._INPUTS, "date")
        )
        recomputed = with_card_features(
            materialize(payments.join(keys_in_range, join_keys))
        ).filter("affected")
        return existing.join(
            keys_in_range.filter("affected"), join_keys, "left_anti"
        ).unionByName(recomputed.drop("affected"))

    def result(self) -> DataFrame:
        return super().result().drop("amount")


class LabelStore(IncrementalJob):
    """Maintains each payment's latest label. ``run`` ingests payments and ``merge_verdicts`` applies label updates.

    Updates for unknown payments are buffered in a side table and applied if the payment arrives later.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = (
            "id long, card_id string, transaction_ts timestamp, original_class int, class int, "
            "update_id long, reported_at timestamp"
        )
        super().__init__(spark, path, columns)
        self._waiting = PartitionUpsertTable(
            spark,
            f"{path}/unmatched",
            f"{LABEL_UPDATE_SCHEMA.toDDL()}, date date",
            "date",
        )

    def relevant(self, source: DataFrame) -> DataFrame:
        return _with_date(
            deduplicate_payments(
                source, "card_id", "transaction_ts", "class", "raw_loaded_at"
            )
        )

    def merged(self, existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        new_rows = new_rows.withColumnRenamed("class", "original_class")
        labelled = _apply_label_update(
            new_rows.join(winning_verdicts(self._waiting.read()), "id", "left"),
            col("verdict"),
        )
        return existing.unionByName(labelled.select(*self.table.schema.names))

    def merge_verdicts(self, updates: DataFrame) -> None:
        """Apply a batch of label updates. Batches may arrive out of order or be replayed."""
        with temporary_scratch(self.spark):
            valid_updates = materialize(decided(updates).distinct())
            payment_dates = filter_by_keys(
                self.table.read().select("id", "date", lit(True).alias("known")),
                valid_updates,
                "id",
            )
            joined = materialize(valid_updates.join(payment_dates, "id", "left"))
            unmatched = joined.filter(col("known").isNull()).withColumn(
                "date", utc_date("reported_at")
            )
            self._waiting.upsert(unmatched, ["update_id"])

            matched = joined.filter("known")
            affected_dates = get_partition_values(matched, "date")
            existing = self.table.read(affected_dates).join(
                winning_verdicts(matched), "id", "left"
            )
            current_update = when(col("update_id").isNotNull(), verdict())
            self.table.replace_partitions(
                affected_dates,
                _apply_label_update(existing, greatest(current_update, "verdict")),
            )

    def unmatched_verdicts(self) -> DataFrame:
        """Return the label updates whose payment has not been ingested yet."""
        return (
            self._waiting.read()
            .drop("date")
            .join(self.table.read().select("id"), "id", "left_anti")
        )


def _with_date(payments: DataFrame) -> DataFrame:
    return payments.withColumn("date", utc_date())


def _apply_label_update(payments: DataFrame, latest_update: Column) -> DataFrame:
    return payments.withColumns(
        {
            "class": coalesce(
                latest_update["class"], "original_class", lit(LEGITIMATE)
            ),
            "update_id": latest_update["update_id"],
            "reported_at": latest_update["reported_at"],
        }
    )
