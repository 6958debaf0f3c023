"""Monitor production scorers as transaction labels arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, size, struct

from cardsift.operators.metrics import (
    CONFUSION_COLUMNS,
    compute_classification_metrics,
    filter_valid_scores,
    with_classification_metrics,
)
from cardsift.operators.verdicts import decided, verdict
from cardsift.schema import LABEL_UPDATE_SCHEMA, SCORE_LOG_SCHEMA
from cardsift.sources.growing_tables import VersionedKeyedTable
from cardsift.sources.parquet import read_folder, write_folder
from cardsift.sources.tables import to_struct_type
from cardsift.streaming.job import StreamJob, read_parquet_stream

_OUTCOME_SCHEMA = (
    "id long, label int, scores array<struct<name: string, score: double>>"
)
_METRICS_SCHEMA = (
    "name string, tp long, fp long, fn long, tn long, precision double, recall double"
)


class ScorerMonitor(StreamJob):
    """Maintain each scorer's confusion matrix against the latest labels.

    A label may arrive before its score, arrive weeks later or override an earlier label, which a stream-stream
    join cannot express. Both streams therefore feed one aggregation keyed by transaction, whose state is a score
    per scorer and the latest label. Duplicate events affect neither. Only transactions with both are stored and counted.

    Each micro-batch updates the counts incrementally by adding its transactions' new outcomes and subtracting their
    previous ones. The counts alternate between two directories, so a retried batch starts from the same state.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        score_input_dir: str,
        label_input_dir: str,
        output_dir: str,
    ) -> None:
        super().__init__(spark, output_dir)
        self.score_inbox = score_input_dir
        self.verdict_inbox = label_input_dir
        self.outcomes = VersionedKeyedTable(
            spark, f"{output_dir}/outcomes", _OUTCOME_SCHEMA, "id"
        )
        self._metrics = f"{output_dir}/metrics"

    def stream(self) -> DataFrame:
        scores_df = filter_valid_scores(
            read_parquet_stream(self.spark, self.score_inbox, SCORE_LOG_SCHEMA)
        )
        labels_df = decided(
            read_parquet_stream(self.spark, self.verdict_inbox, LABEL_UPDATE_SCHEMA)
        )
        events_df = scores_df.select(
            "id", struct("name", "score").alias("score")
        ).unionByName(
            labels_df.select("id", verdict().alias("verdict")), allowMissingColumns=True
        )
        transactions_df = events_df.groupBy("id").agg(
            F.max("verdict")["class"].alias("label"),
            collect_set("score").alias("scores"),
        )
        return transactions_df.filter(col("label").isNotNull() & (size("scores") > 0))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_signed_counts(outcomes_df: DataFrame, sign: int) -> DataFrame:
            counts_df = compute_classification_metrics(
                outcomes_df.select("label", inline("scores"))
            )
            return counts_df.select(
                "name",
                *((sign * col(column)).alias(column) for column in CONFUSION_COLUMNS),
            )

        previous_dir, current_dir = (
            f"{self.folder}/counts-{version % 2}"
            for version in (batch_id - 1, batch_id)
        )
        deltas_df = compute_signed_counts(batch_df, 1).union(
            compute_signed_counts(self.outcomes.read_before(batch_id, batch_df), -1)
        )
        combined_df = (
            self._read(previous_dir).select("name", *CONFUSION_COLUMNS).union(deltas_df)
        )
        counts_df = combined_df.groupBy("name").agg(
            *(F.sum(column).alias(column) for column in CONFUSION_COLUMNS)
        )
        write_folder(
            with_classification_metrics(counts_df).to(to_struct_type(_METRICS_SCHEMA)),
            current_dir,
            replace=True,
        )
        self.outcomes.upsert(batch_id, batch_df)
        write_folder(self._read(current_dir), self._metrics, replace=True)

    def result(self) -> DataFrame:
        return self._read(self._metrics)

    def _read(self, path: str) -> DataFrame:
        return read_folder(self.spark, path, to_struct_type(_METRICS_SCHEMA))
