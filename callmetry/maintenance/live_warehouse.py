"""Incrementally maintain a warehouse from new calls, call revisions and profile updates."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    struct,
)

from callmetry import schemas
from callmetry.concurrency import run_concurrently
from callmetry.curated import CALL_TABLES, customers, model_metrics
from callmetry.curated.tables import CuratedTables
from callmetry.functions.calendar import day_of, is_on_days, month_of
from callmetry.ingest.archive import LOG_DAY_COLUMN, UNDATED_PARTITION, log_day
from callmetry.maintenance.change_feeds import (
    CALL_REVISIONS,
    PROFILE_UPDATES,
    VersionedTable,
)
from callmetry.operators.deduplication import (
    deduplicate_in_time_partitions,
    prefilter_by_ids,
    find_new_calls,
)
from callmetry.operators.lookups import computed_lookup
from callmetry.sources.batch_tables import (
    DEFAULT_PARTITION,
    PartitionFilter,
    AppendTable,
    UpsertTable,
)
from callmetry.sources.erased_customers import (
    anonymise_erased_customers,
    exclude_erased_customers,
)
from callmetry.sources.scratch import materialize, scratch_scope
from callmetry.sources.warehouse import Warehouse, create_empty_df, get_partition_values

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]


class LiveWarehouse:
    """Keeps the three call tables consistent with a full rebuild from current calls and profiles.

    The current calls are the deduplicated delivered rows with each call's highest revision
    applied, so batches can be replayed or arrive out of order. A batch recomputes only the
    affected days and customers. Daily and monthly partial aggregates are stored for this, because
    means and modes cannot be updated incrementally from their published values.

    Reads are rejected while a batch is in progress. After an interruption, the next update of any
    kind first completes the pending batch from its stored data.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._curated = CuratedTables(warehouse)
        self._daily, self._customers, self._usecases = map(
            self._curated.maintained, CALL_TABLES
        )

        state_store = warehouse.below("live")
        empty_logs = create_empty_df(self._spark, schemas.INFERENCE_LOGS)
        self._pending = state_store.location("_pending_batch")
        self._delivered = AppendTable(
            state_store, "calls", empty_logs.schema, partition_by=month_of("timestamp")
        )
        self._revisions = VersionedTable(state_store, "revisions", CALL_REVISIONS)
        self._profiles = VersionedTable(state_store, "profiles", PROFILE_UPDATES)
        self._account_months = UpsertTable(
            state_store,
            "account_months",
            _account_months(_with_month(empty_logs)).schema,
            _CUSTOMER_MONTH_KEY,
        )
        day_keys = [LOG_DAY_COLUMN, *model_metrics.USECASE_KEYS]
        self._usecase_days = UpsertTable(
            state_store, "usecase_days", _usecase_days(empty_logs).schema, day_keys
        )

    @scratch_scope()
    def initialise(self, logs: DataFrame, profiles: DataFrame) -> None:
        """Run the initial load from deduplicated calls, skipping tables that are already loaded."""
        if self._daily.exists() and not self._delivered.exists():
            raise RuntimeError("another job keeps this warehouse's daily facts current")
        self._finish_pending()
        if not self._is_loaded():
            self._curated.begin("first load")

        def load_calls() -> None:
            if not self._delivered.exists():
                distinct_calls = deduplicate_in_time_partitions(
                    anonymise_erased_customers(logs, self._warehouse)
                )
                self._delivered.initialise(distinct_calls, clustered=True)

        run_concurrently(
            self._spark,
            load_calls,
            lambda: self._profiles.initialise(
                exclude_erased_customers(profiles, self._warehouse)
            ),
        )
        calls = self._calls()

        def load_daily_facts() -> None:
            if not self._daily.exists():
                self._daily.initialise(model_metrics.daily_model_metrics(calls))

        def load_customers() -> None:
            self._account_months.initialise(_account_months(_with_month(calls)))
            self._customers.initialise(
                _usage(self._profiles.read(), self._account_months.read())
            )

        def load_usecases() -> None:
            self._usecase_days.initialise(_usecase_days(calls))
            self._usecases.initialise(
                model_metrics.compute_usecase_metrics_from_totals(
                    self._usecase_days.read()
                )
            )

        run_concurrently(self._spark, load_daily_facts, load_customers, load_usecases)
        self._open_to_readers()

    def add_calls(self, batch_id: str, logs: DataFrame) -> None:
        """Append new calls, skipping exact duplicates of previously delivered rows."""
        logs = anonymise_erased_customers(logs, self._warehouse)

        def write_batch(pending_batch_id: str) -> None:
            existing_calls = self._delivered.read(self._delivered.parts_of(logs))
            self._delivered.add(
                pending_batch_id,
                find_new_calls(logs, existing_calls, logs.drop("log_id").columns),
            )

        self._update(f"calls {batch_id}", write_batch)

    def revise_calls(self, batch_id: str, revisions: DataFrame) -> None:
        """Upsert or delete calls, including those that have not been delivered yet."""
        revisions = anonymise_erased_customers(revisions, self._warehouse)
        self._update(
            f"revisions {batch_id}", partial(self._revisions.apply, changes=revisions)
        )

    def update_profiles(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert or delete profiles."""
        updates = exclude_erased_customers(updates, self._warehouse)
        self._update(
            f"profiles {batch_id}", partial(self._profiles.apply, changes=updates)
        )

    @scratch_scope()
    def _update(self, batch_id: str, write_batch: Callable[[str], object]) -> None:
        if not self._is_loaded():
            raise RuntimeError("initialise the warehouse before updating it")
        self._finish_pending()
        if not self._customers.has(batch_id):
            self._pending.write_text(batch_id)
            write_batch(batch_id)
            self._finish_pending()

    def _finish_pending(self) -> None:
        """Propagate the pending batch's stored changes to the tables. Each step is idempotent.

        A batch interrupted before it was stored has no effect and can be resubmitted.
        """
        batch_id = self._pending.read_text()
        feeds = (self._delivered, self._revisions, self._profiles)
        if not batch_id or all(feed.latest_batch() != batch_id for feed in feeds):
            return
        self._curated.begin(batch_id)
        changed_calls = self._delivered.added_by(batch_id)
        if self._revisions.latest_batch() == batch_id:
            revised_calls = self._revisions.touched_by(batch_id, self._delivered.read())
            changed_calls = materialize(
                revised_calls.select("timestamp", "customer_id")
            )
        if changed_calls.isEmpty():
            self._refresh_usage(batch_id, self._profiles.changed_by(batch_id))
        else:
            calls = self._calls(
                [*self._delivered.parts_of(changed_calls), DEFAULT_PARTITION]
            )
            days = get_partition_values(changed_calls, day_of("timestamp"))
            run_concurrently(
                self._spark,
                partial(self._refresh_customers, batch_id, calls, changed_calls),
                partial(self._restate, batch_id, calls, days),
                partial(self._refresh_usecases, batch_id, calls, days),
            )
        self._open_to_readers()
        self._pending.write_text("")

    def _restate(self, batch_id: str, calls: DataFrame, days: list[date]) -> None:
        facts = model_metrics.daily_model_metrics(
            calls.filter(is_on_days("timestamp", days))
        )
        self._daily.replace(
            batch_id, self._daily.read().filter(is_on_days("date", days)), facts
        )

    def _refresh_usecases(
        self, batch_id: str, calls: DataFrame, days: list[date]
    ) -> None:
        new_totals = _usecase_days(
            calls.filter(is_on_days("timestamp", days) | isnull("timestamp"))
        )
        stale_totals = self._usecase_days.read().filter(
            col(LOG_DAY_COLUMN).isin(UNDATED_PARTITION, *map(str, days))
        )
        self._usecase_days.replace(batch_id, stale_totals, new_totals)
        facts = model_metrics.compute_usecase_metrics_from_totals(
            self._usecase_days.read()
        )
        self._usecases.replace(batch_id, self._usecases.read(), facts)

    def _refresh_customers(
        self, batch_id: str, calls: DataFrame, changed_calls: DataFrame
    ) -> None:
        affected_keys = materialize(
            _with_month(changed_calls).select(*_CUSTOMER_MONTH_KEY).dropna().distinct()
        )
        monthly_aggregates = _account_months(
            prefilter_by_ids(_with_month(calls), affected_keys)
        )
        self._account_months.replace(
            batch_id,
            affected_keys,
            monthly_aggregates.join(affected_keys, _CUSTOMER_MONTH_KEY, "left_semi"),
        )
        self._refresh_usage(batch_id, affected_keys)

    def _refresh_usage(self, batch_id: str, changed_rows: DataFrame) -> None:
        affected_customers = computed_lookup(
            changed_rows.select("customer_id").dropna().distinct()
        )
        profiles = self._profiles.read().join(
            affected_customers, "customer_id", "left_semi"
        )
        usage = _usage(profiles, self._account_months.read_groups(affected_customers))
        self._customers.replace(batch_id, affected_customers, usage)

    def _calls(self, months: PartitionFilter = None) -> DataFrame:
        """Return current calls for ``months`` (default all), plus other months' revised calls."""
        return self._revisions.laid_over(self._delivered.read(months))

    def _is_loaded(self) -> bool:
        return all(
            table.exists() for table in (self._daily, self._customers, self._usecases)
        )

    def _open_to_readers(self) -> None:
        for table_name in CALL_TABLES:
            self._curated.finish(table_name)


def _with_month(calls: DataFrame) -> DataFrame:
    return calls.withColumn(
        "month", coalesce(month_of("timestamp").cast("string"), lit(UNDATED_PARTITION))
    )


def _account_months(calls: DataFrame) -> DataFrame:
    """Return one row per customer and ``month``, with aggregates for each model and use case."""
    aggregates = customers.usage_tallies(calls, "month").repartition("customer_id")
    aggregate_struct = struct(*aggregates.drop(*_CUSTOMER_MONTH_KEY).columns)
    return aggregates.groupBy(*_CUSTOMER_MONTH_KEY).agg(
        collect_list(aggregate_struct).alias("tallies")
    )


def _usage(profiles: DataFrame, account_months: DataFrame) -> DataFrame:
    aggregates = customers.merge_tallies(
        account_months.select("customer_id", inline("tallies"))
    )
    return customers.join_profiles_with_usage(
        profiles, customers.compute_usage_from_aggregates(aggregates)
    )


def _usecase_days(calls: DataFrame) -> DataFrame:
    return model_metrics.aggregate_usecase_totals(calls, log_day())
