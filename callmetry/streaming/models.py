"""Streaming jobs for model metrics and error alerts. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import DataStreamReader

from callmetry import schemas
from callmetry.curated import DAILY_METRICS_TABLE, model_metrics
from callmetry.curated.model_metrics import DAILY_KEYS
from callmetry.curated.tables import CuratedTables
from callmetry.functions import measures
from callmetry.functions.aggregates import sum_partials, sum_by_keys
from callmetry.functions.calendar import is_on_days, month_of
from callmetry.functions.numbers import percent
from callmetry.session import SHUFFLE_PARTITIONS, clone_session
from callmetry.sources.batch_tables import AppendTable, UpsertTable
from callmetry.sources.scratch import materialize
from callmetry.sources.warehouse import Warehouse, create_empty_df, get_partition_values
from callmetry.streaming.job import StreamJob

_AGGREGATION_KEYS = (*DAILY_KEYS, "latency_ms")

_STATE_PARTITIONS = 8
_ALERTS_SCHEMA = schemas.build_schema(
    model=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    window_end=schemas.TIMESTAMP,
    calls=schemas.LONG,
    failures=schemas.LONG,
    error_rate_pct=schemas.DOUBLE,
)


class DailyMetricsStream(StreamJob):
    """Incrementally update the daily fact table to match a full rebuild, including the exact p95.

    Calls are pre-aggregated by date, model and latency value, so the stored state is bounded by
    key cardinality rather than call volume. Each batch recomputes only the dates it contains.

    Dates written by a batch load are preserved. The stream has not seen their underlying calls, so
    it rejects new calls for those dates; use a live warehouse to ingest them.
    """

    name = "daily_model_metrics"
    columns = model_metrics.METRIC_INPUT_COLUMNS

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = _aggregate_by_latency(
            create_empty_df(self.spark, schemas.INFERENCE_LOGS)
        ).schema
        merge = sum_by_keys(_AGGREGATION_KEYS)
        month = month_of("date")
        self._tallies = AppendTable(
            self.home, "latency_tallies", schema, merge, partition_by=month
        )
        self._curated = CuratedTables(warehouse)
        self._facts = self._curated.maintained(DAILY_METRICS_TABLE)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        new_partials = self._tallies.add(batch_id, _aggregate_by_latency(batch_df))
        affected_days = get_partition_values(new_partials, "date")
        if conflicting_days := sorted(
            self._loaded_days().intersection(map(str, affected_days))
        ):
            raise ValueError(
                f"a load has stored the facts of {', '.join(conflicting_days)}"
            )
        partials = self._tallies.read(self._tallies.parts_of(new_partials)).filter(
            is_on_days("date", affected_days)
        )
        sum_exprs = sum_partials(partials, partials.drop(*_AGGREGATION_KEYS).columns)
        totals = model_metrics.aggregate_with_p95_latency(
            partials, DAILY_KEYS, sum_exprs, weight="timed_calls"
        )
        self._facts.upsert(
            batch_id, model_metrics.compute_metrics_from_totals(totals, DAILY_KEYS)
        )
        self._curated.finish(DAILY_METRICS_TABLE)

    def read(self) -> DataFrame:
        return self._facts.read()

    def _loaded_days(self) -> set[str]:
        """Initialise the fact table from any rows written by another job and return their dates."""
        marker_file = self.home.location("_loaded_days")
        if not (marker_file.exists() and self._facts.exists()):
            if self._curated.is_finished(DAILY_METRICS_TABLE):
                existing_facts = materialize(self._curated.read(DAILY_METRICS_TABLE))
                marker_file.write_text(
                    " ".join(map(str, get_partition_values(existing_facts, "date")))
                )
                self._facts.initialise(existing_facts)
            else:
                marker_file.write_text("")
        return set(marker_file.read_text().split())


class ErrorAlertStream(StreamJob):
    """Maintain a table of one-hour sliding windows in which a model's error rate exceeds the limit.

    Windows start on every quarter hour. Spark's state store holds two counts per model and window,
    so it grows with the time range rather than call volume. An alert is retracted if late-arriving
    calls bring the error rate back within the limit.
    """

    name = "error_alerts"

    def __init__(
        self, warehouse: Warehouse, min_calls: int = 10, max_error_pct: int = 5
    ) -> None:
        super().__init__(warehouse)
        self._min_calls = min_calls
        self._max_error_pct = max_error_pct
        self._alerts = UpsertTable(
            self.home, "alerts", _ALERTS_SCHEMA, ["model", "window_start"]
        )

    def session(self) -> SparkSession:
        # Spark creates one state store per shuffle partition, so the thousands of partitions
        # configured for batch jobs would only add overhead.
        num_partitions = min(
            int(self.spark.conf.get(SHUFFLE_PARTITIONS)), _STATE_PARTITIONS
        )
        return clone_session(self.spark, {SHUFFLE_PARTITIONS: str(num_partitions)})

    def stream(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return (
            model_metrics.prepare_daily_logs(super().stream(reader, landing_dir))
            .groupBy("model", window("timestamp", "1 hour", "15 minutes"))
            .agg(measures.calls(), measures.failures())
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        if self._alerts.has(batch_id):
            # The alerts are already written, but the state store only commits a fully consumed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        calls = col("calls")
        failures = col("failures")
        window_metrics = batch_df.withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "error_rate_pct": percent(failures, calls),
            }
        )
        should_alert = (calls >= self._min_calls) & (
            failures * 100 > calls * self._max_error_pct
        )
        self._alerts.keep_where(batch_id, window_metrics, should_alert)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _aggregate_by_latency(logs: DataFrame) -> DataFrame:
    return (
        model_metrics.prepare_daily_logs(logs)
        .groupBy(*_AGGREGATION_KEYS)
        .agg(*model_metrics.call_aggregates())
    )
