"""Payment feature engineering and feature table builders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    max_by,
    struct,
    unix_micros,
    when,
)

from cardsift.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    is_night,
    offset_to_timestamp,
    utc_hour,
)
from cardsift.functions.money import RunningAmounts
from cardsift.operators.arrival import with_point_in_time_sums
from cardsift.operators.cleaning import (
    impute_missing,
    compute_fill_values,
    nullify_non_finite,
    has_card_and_time,
    deduplicate_by_keys,
    deduplicate_stored_rows,
)
from cardsift.operators.pseudo_cards import PSEUDO_CARDS, with_pseudo_cards
from cardsift.operators.rolling import Lookback, with_rolling_sums
from cardsift.schema import (
    CARD_FEATURE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    NUMERIC_COLUMNS,
    AVG_SPEND,
    VALUE_COLUMNS,
    VELOCITY,
)
from cardsift.sources.scratch import materialize

# Velocity includes the current payment; the average spend window ends one second earlier to exclude it.
VELOCITY_LOOKBACK = Lookback(24 * MICROS_PER_HOUR)
SPEND_LOOKBACK = Lookback(7 * MICROS_PER_DAY, 1 * MICROS_PER_SECOND)

ARRIVAL_ORDER = ("raw_loaded_at", "id")


def with_row_features(payments: DataFrame) -> DataFrame:
    """Add the row-level features: hour, night flag and log amount."""
    return payments.withColumns(
        {
            "transaction_hour": utc_hour(),
            "is_night_transaction": is_night(utc_hour()),
            "transaction_amount_log": log(col("amount") + 1),
        }
    )


def with_velocity(
    payments: DataFrame, lookback: Lookback = VELOCITY_LOOKBACK
) -> DataFrame:
    """Add the card's payment count over the lookback window (default: last 24 hours)."""
    return with_rolling_sums(
        payments.withColumn(VELOCITY, lit(1)), ["card_id"], {VELOCITY: lookback}
    )


def with_avg_spend(
    payments: DataFrame, lookback: Lookback = SPEND_LOOKBACK
) -> DataFrame:
    """Add the card's average amount over the lookback window (default: previous 7 days), or 0 if it is empty."""
    amounts = RunningAmounts.fitted_to(payments)
    amount_cols = amounts.parts()
    return _finalise_avg_spend(
        with_rolling_sums(
            payments.withColumns(amount_cols),
            ["card_id"],
            dict.fromkeys(amount_cols, lookback),
        ),
        amounts,
    )


def with_card_features(payments: DataFrame) -> DataFrame:
    """Add both velocity and average spend with a single shuffle and sort."""
    amounts = RunningAmounts.fitted_to(payments)
    measure_cols, lookbacks = _card_measures(amounts)
    return _finalise_avg_spend(
        with_rolling_sums(payments.withColumns(measure_cols), ["card_id"], lookbacks),
        amounts,
    )


def with_card_features_on_arrival(
    payments: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add point-in-time velocity and average spend, as of each payment's arrival in the feed.

    ``history`` holds the card ID, timestamp and amount of payments that arrived before all of ``payments``.
    """
    amount_df = payments.select("amount")
    amounts = RunningAmounts.fitted_to(
        amount_df if history is None else amount_df.union(history.select("amount"))
    )
    measure_cols, lookbacks = _card_measures(amounts)
    history_measures = None if history is None else history.withColumns(measure_cols)
    sums = with_point_in_time_sums(
        payments.withColumns(measure_cols),
        "card_id",
        lookbacks,
        ARRIVAL_ORDER,
        history_measures,
    )
    return _finalise_avg_spend(sums, amounts)


def _card_measures(
    amounts: RunningAmounts,
) -> tuple[dict[str, Column], dict[str, Lookback]]:
    """Return the columns to sum for both card features, and the lookback window of each."""
    amount_cols = amounts.parts()
    return {VELOCITY: lit(1), **amount_cols}, {
        VELOCITY: VELOCITY_LOOKBACK,
        **dict.fromkeys(amount_cols, SPEND_LOOKBACK),
    }


def _finalise_avg_spend(sums: DataFrame, amounts: RunningAmounts) -> DataFrame:
    return sums.withColumn(AVG_SPEND, coalesce(amounts.mean(), lit(0.0))).drop(
        *amounts.parts()
    )


def build_card_snapshot(payments: DataFrame) -> DataFrame:
    """Return each card's last payment, velocity and average spend as of the latest timestamp across all cards."""
    as_of = payments.agg(F.max("transaction_ts")).scalar()
    age_micros = unix_micros("as_of") - unix_micros("transaction_ts")

    def is_within(lookback: Lookback) -> Column:
        return age_micros.between(lookback.newest, lookback.oldest)

    return (
        payments.withColumn("as_of", as_of)
        .groupBy("card_id")
        .agg(
            F.max("as_of").alias("as_of"),
            F.max("transaction_ts").alias("last_tx_ts"),
            max_by("amount", struct("transaction_ts", "id")).alias("last_amount"),
            count_if(is_within(VELOCITY_LOOKBACK)).alias(VELOCITY),
            coalesce(
                avg(when(is_within(SPEND_LOOKBACK), col("amount"))), lit(0.0)
            ).alias(AVG_SPEND),
        )
    )


def deduplicate_raw_transactions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw transactions, keeping the lowest ``id``, and materialize the result for repeated scans."""
    return materialize(deduplicate_by_keys(raw_df.select("id", *VALUE_COLUMNS)))


def build_pseudo_card_features(
    transactions: DataFrame, num_cards: int = PSEUDO_CARDS
) -> DataFrame:
    """Build the 39-column feature table from materialized, deduplicated transactions that have no card ID.

    Only time and amount pass through the sorts for pseudo-card assignment and rolling sums. The remaining columns
    are joined back once.
    """
    imputed_df = impute_missing(
        transactions.select("id", *VALUE_COLUMNS), compute_fill_values(transactions)
    )
    assigned_df = with_pseudo_cards(
        imputed_df.select("id", "time_seconds", "amount"), num_cards
    )
    features_df = with_card_features(
        assigned_df.withColumn("transaction_ts", offset_to_timestamp())
    )
    joined_df = features_df.join(imputed_df.drop("time_seconds", "amount"), "id")
    return with_row_features(joined_df).select(*FEATURE_TABLE_COLUMNS)


def prepare_card_payments(feed: DataFrame) -> DataFrame:
    """Return a materialized feed's deduplicated payments with a card ID and timestamp, ready for repeated scans."""
    valid_df = feed.filter(has_card_and_time()).select(
        "id", "card_id", "transaction_ts", *NUMERIC_COLUMNS, "class"
    )
    return deduplicate_stored_rows(nullify_non_finite(valid_df))


def with_all_features(payments: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Impute missing values in payments with real card IDs, and add all five engineered features."""
    return with_row_features(with_card_features(impute_missing(payments, medians)))


def build_card_features(feed: DataFrame) -> DataFrame:
    """Build the 38-column feature table from the feed. Payments without a card ID or timestamp are ignored."""
    payments = prepare_card_payments(feed)
    return with_all_features(payments, compute_fill_values(payments)).select(
        *CARD_FEATURE_COLUMNS
    )
