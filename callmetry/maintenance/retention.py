"""Expire archived calls, keeping monthly summaries so that all-time usage stays accurate."""

import hashlib
import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, when

from callmetry import schemas
from callmetry.functions import measures
from callmetry.functions.aggregates import sum_by_keys, stable_sum
from callmetry.functions.calendar import month_label
from callmetry.functions.nulls import or_unknown, zero_if_null, all_not_null
from callmetry.ingest.archive import UNDATED_PARTITION, LogArchive
from callmetry.sources.batch_tables import AppendTable
from callmetry.sources.warehouse import Warehouse, create_empty_df

_SUMMARY_KEYS = ("month", "model", "customer_id")


class RetentionManager:
    """Enforces retention on a warehouse's log archive.

    Summaries omit ``log_id`` and have one row per month, model and customer, which keeps distinct
    customer counts exact. Expiring files are recorded in a manifest before they are summarised,
    and the batch ID is a hash of their names. A restarted or repeated run therefore never
    double-counts a call, and calls arriving after their day has expired are summarised by the
    next run.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._archive = LogArchive(warehouse)
        schema = _summaries(
            create_empty_df(warehouse.spark, schemas.INFERENCE_LOGS)
        ).schema
        self._summaries = AppendTable(
            warehouse, "expired_usage", schema, sum_by_keys(_SUMMARY_KEYS)
        )
        self._noted = warehouse.location("expired_usage/_expiring_files")

    def expire(self, cutoff_date: date) -> None:
        """Summarise and delete calls before ``cutoff_date``, then compact the remaining days."""
        self.summarise(cutoff_date)
        self._drop_summarised()
        self._archive.compact()

    def summarise(self, cutoff_date: date) -> None:
        """Complete any interrupted run, then summarise expiring files (step 1 of :meth:`expire`)."""
        self._drop_summarised()
        if files := self._archive.files_before(cutoff_date):
            self._noted.write_text(json.dumps(files))
            self._summaries.add(
                _compute_batch_id(files), _summaries(self._archive.read_files(files))
            )

    def all_time_usage(self) -> DataFrame:
        """Return usage, spend and CSAT by month and model, across expired and retained calls."""
        retained = _summaries(self._archive.read(without=self._summarised_files()))
        expired = self._summaries.read().withColumnRenamed("calls", "expired_calls")
        return (
            expired.unionByName(retained.withColumnRenamed("calls", "kept_calls"), True)
            .groupBy("month", "model")
            .agg(
                *(
                    zero_if_null(F.sum(name)).alias(name)
                    for name in ("expired_calls", "kept_calls")
                ),
                count_distinct("customer_id").alias("customers"),
                zero_if_null(F.sum("total_tokens")).alias("total_tokens"),
                stable_sum("spend_usd").alias("spend_usd"),
                measures.pooled_csat().alias("avg_csat"),
            )
        )

    def _summarised_files(self) -> list[str]:
        files = json.loads(self._noted.read_text() or "[]")
        return files if self._summaries.has(_compute_batch_id(files)) else []

    def _drop_summarised(self) -> None:
        self._archive.retire(self._summarised_files())


def _summaries(calls: DataFrame) -> DataFrame:
    month = when(all_not_null("timestamp"), month_label("timestamp")).otherwise(
        UNDATED_PARTITION
    )
    return calls.groupBy(month.alias("month"), or_unknown("model"), "customer_id").agg(
        measures.calls(),
        F.sum("total_tokens").alias("total_tokens"),
        measures.spend(),
        *measures.csat_partial_aggregates(),
    )


def _compute_batch_id(files: list[str]) -> str:
    return hashlib.sha256("\n".join(files).encode()).hexdigest()
