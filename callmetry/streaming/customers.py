"""Streaming jobs that track low-CSAT customers and unrecovered call failures."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, lit

from callmetry import schemas
from callmetry.accounts.health import (
    OUTREACH_CSAT_THRESHOLD,
    OUTREACH_WINDOW_DAYS,
    aggregate_daily_customer_metrics,
)
from callmetry.functions import measures
from callmetry.functions.aggregates import sum_by_keys
from callmetry.functions.calendar import day_of, is_on_days, month_of, time_bucket
from callmetry.functions.nulls import is_true, all_not_null
from callmetry.operators.lookups import broadcast_if_small
from callmetry.reliability.errors import RETRY_WINDOW
from callmetry.sources.batch_tables import AppendTable, UpsertTable
from callmetry.sources.scratch import materialize
from callmetry.sources.warehouse import Warehouse, create_empty_df, get_partition_values
from callmetry.streaming.job import StreamJob

_OUTREACH_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG,
    last_active=schemas.DATE,
    calls_7d=schemas.LONG,
    csat_7d=schemas.DOUBLE,
)

_CALLER_KEYS = ["customer_id", "use_case"]
_FAILURES_SCHEMA = schemas.build_schema(
    log_id=schemas.STRING,
    timestamp=schemas.TIMESTAMP,
    customer_id=schemas.LONG,
    use_case=schemas.STRING,
    model=schemas.STRING,
    error_type=schemas.STRING,
)
_SUCCESS_SPANS_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG,
    use_case=schemas.STRING,
    date=schemas.DATE,
    slot=schemas.LONG,
    first=schemas.TIMESTAMP,
    last=schemas.TIMESTAMP,
)


class OutreachStream(StreamJob):
    """Maintain a table of customers whose latest seven-day CSAT is below the threshold.

    A customer's last active date never decreases, so dates outside the window are dropped when
    the daily aggregates are compacted. Customers whose CSAT recovers are removed from the table.
    """

    name = "low_csat_outreach"
    columns = ("customer_id", "timestamp", "csat_score")

    def __init__(
        self, warehouse: Warehouse, threshold: float = OUTREACH_CSAT_THRESHOLD
    ) -> None:
        super().__init__(warehouse)
        self._threshold = threshold
        schema = aggregate_daily_customer_metrics(
            create_empty_df(self.spark, schemas.INFERENCE_LOGS)
        ).schema
        merge = sum_by_keys(["customer_id", "date"])
        self._days = AppendTable(
            self.home, "days", schema, lambda df: merge(_filter_latest_week(df))
        )
        self._list = UpsertTable(
            self.home, "outreach", _OUTREACH_SCHEMA, ["customer_id"]
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        active_customers = self._days.add(
            batch_id, aggregate_daily_customer_metrics(batch_df)
        ).select("customer_id")
        weekly_metrics = (
            _filter_latest_week(
                self._days.read().join(active_customers, "customer_id", "left_semi")
            )
            .groupBy("customer_id")
            .agg(
                F.max("date").alias("last_active"),
                F.sum("calls").alias("calls_7d"),
                measures.pooled_csat().alias("csat_7d"),
            )
        )
        self._list.keep_where(
            batch_id, weekly_metrics, col("csat_7d") < self._threshold
        )

    def read(self) -> DataFrame:
        return self._list.read()


class UnrecoveredFailureStream(StreamJob):
    """Maintain a table of failed calls with no successful call within the retry window.

    A success recovers failures for the same customer and use case in the preceding ``window``,
    regardless of arrival order. Only the first and last success timestamps are stored per time
    bucket of that length, which avoids a quadratic join on bursts of calls.
    """

    name = "unrecovered_failures"
    columns = (*_FAILURES_SCHEMA.names, "is_success")

    def __init__(self, warehouse: Warehouse, window: timedelta = RETRY_WINDOW) -> None:
        super().__init__(warehouse)
        self._window = window
        self._successes = AppendTable(
            self.home,
            "success_spans",
            _SUCCESS_SPANS_SCHEMA,
            _merge_spans,
            partition_by=month_of("date"),
        )
        self._failures = UpsertTable(
            self.home,
            "failures",
            _FAILURES_SCHEMA,
            ["log_id"],
            partition_by=month_of("timestamp"),
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        calls = batch_df.filter(all_not_null(*_CALLER_KEYS, "timestamp"))
        self._successes.add(batch_id, self._success_spans(calls))

        # The batch can only affect failures within the retry window of its calls.
        affected_days = self._days_within_reach(calls)
        months = {day.replace(day=1).isoformat() for day in affected_days}
        existing_failures = self._failures.read(months).filter(
            is_on_days("timestamp", affected_days)
        )
        new_failures = (
            calls.filter(measures.is_failure())
            .select(*_FAILURES_SCHEMA.names)
            .distinct()
        )
        failures = materialize(
            existing_failures.withColumn("is_listed", lit(True)).unionByName(
                new_failures, allowMissingColumns=True
            )
        )
        successes = self._successes.read(months).filter(
            is_on_days("date", affected_days)
        )
        recovered_ids = self._recovered(failures, successes)
        is_listed = is_true(col("is_listed"))
        is_recovered = is_true(col("is_recovered"))
        needs_delete_or_insert = (is_listed & is_recovered) | (
            ~is_listed & ~is_recovered
        )
        changes = failures.join(recovered_ids, "log_id", "left").filter(
            needs_delete_or_insert
        )
        self._failures.upsert(batch_id, changes, delete_if=is_recovered)

    def read(self) -> DataFrame:
        return self._failures.read()

    def _success_spans(self, calls: DataFrame) -> DataFrame:
        event_time = col("timestamp")
        slot = time_bucket(event_time, self._window)
        span_columns = {
            "date": day_of(event_time),
            "slot": slot,
            "first": event_time,
            "last": event_time,
        }
        return _merge_spans(
            calls.filter(col("is_success") == 1).withColumns(span_columns)
        )

    def _days_within_reach(self, calls: DataFrame) -> list[date]:
        margin_days = math.ceil(self._window / timedelta(days=1))
        days = get_partition_values(calls, day_of("timestamp"))
        ordinals = {
            day.toordinal() + offset
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        return [
            date.fromordinal(ordinal)
            for ordinal in ordinals
            if 1 <= ordinal <= date.max.toordinal()
        ]

    def _recovered(self, failures: DataFrame, spans: DataFrame) -> DataFrame:
        """Return the IDs of failures recovered by a success in the same or the next time bucket."""
        event_time = col("timestamp")
        failure_slot = time_bucket(event_time, self._window)
        slots = explode(array(failure_slot, failure_slot + 1)).alias("slot")
        candidates = broadcast_if_small(
            failures.select("log_id", event_time, *_CALLER_KEYS, slots)
        )
        return (
            spans.join(candidates, [*_CALLER_KEYS, "slot"])
            .filter(event_time.between(col("first") - self._window, col("last")))
            .select("log_id", lit(True).alias("is_recovered"))
            .distinct()
        )


def _filter_latest_week(daily_metrics: DataFrame) -> DataFrame:
    """Filter daily metrics to the seven calendar days ending on each customer's last active date."""
    age_days = datediff(F.max("date").over(Window.partitionBy("customer_id")), "date")
    return (
        daily_metrics.withColumn("age", age_days)
        .filter(col("age") < OUTREACH_WINDOW_DAYS)
        .drop("age")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_CALLER_KEYS, "date", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
