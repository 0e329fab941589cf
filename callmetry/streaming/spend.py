"""Streaming jobs for customer spend. Calls are deduplicated so that each is charged only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide
from pyspark.sql.types import DecimalType

from callmetry import schemas
from callmetry.accounts.billing import is_over_budget
from callmetry.functions import measures
from callmetry.functions.aggregates import sum_by_keys
from callmetry.functions.calendar import month_of
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import MICROS_TYPE, MICROS_PER_DOLLAR, to_micro_dollars
from callmetry.maintenance.change_feeds import (
    CALL_REVISIONS,
    VersionedTable,
    is_deletion,
)
from callmetry.operators.deduplication import deduplicate_calls, find_new_calls
from callmetry.sources.batch_tables import AppendTable, UpsertTable
from callmetry.sources.scratch import materialize
from callmetry.sources.warehouse import Warehouse
from callmetry.streaming.job import StreamJob

_ACCOUNT_MONTH_KEYS = ["customer_id", "month"]
_CHARGED_CALLS_SCHEMA = schemas.build_schema(log_id=schemas.STRING, month=schemas.DATE)
_MONTHLY_SPEND_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG, month=schemas.DATE, calls=schemas.LONG, micros=MICROS_TYPE
)
_OVERRUNS_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG,
    month=schemas.DATE,
    calls=schemas.LONG,
    spend_usd=schemas.DOUBLE,
    monthly_budget_usd=schemas.DOUBLE,
)

# Use a decimal so that reversing a charge leaves no floating-point error in a running total.
_MONEY_TYPE = DecimalType(38, 15)
_REVISABLE_COLUMNS = ("customer_id", "cost_usd", "csat_score")
_TOTALS_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG,
    calls=schemas.LONG,
    spend=_MONEY_TYPE,
    csat_sum=schemas.LONG,
    ratings=schemas.LONG,
)


class BudgetAlertStream(StreamJob):
    """Maintain a table of monthly budget overruns per customer.

    Charged call IDs are stored in a table partitioned by month, and each batch reads only the months
    it contains. An overrun is removed if later credits offset it. Budgets are assumed to be fixed.
    """

    name = "budget_alerts"
    columns = ("log_id", "customer_id", "timestamp", "cost_usd")

    def __init__(self, warehouse: Warehouse, profiles: DataFrame) -> None:
        super().__init__(warehouse)
        self._budgets = profiles.select("customer_id", "monthly_budget_usd")
        merge = sum_by_keys(_ACCOUNT_MONTH_KEYS)
        self._charged = AppendTable(
            self.home, "charged_calls", _CHARGED_CALLS_SCHEMA, partition_by="month"
        )
        self._spend = AppendTable(
            self.home, "spend", _MONTHLY_SPEND_SCHEMA, merge, partition_by="month"
        )
        self._overruns = UpsertTable(
            self.home, "overruns", _OVERRUNS_SCHEMA, _ACCOUNT_MONTH_KEYS
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        incoming_calls = batch_df.filter(
            all_not_null("customer_id", "timestamp")
        ).select(
            "log_id",
            "customer_id",
            month_of("timestamp").alias("month"),
            to_micro_dollars("cost_usd").alias("micros"),
        )
        months = self._spend.parts_of(incoming_calls)
        new_calls = materialize(
            find_new_calls(incoming_calls, self._charged.read(months))
        )
        batch_spend = new_calls.groupBy(*_ACCOUNT_MONTH_KEYS).agg(
            measures.calls(), F.sum("micros").alias("micros")
        )
        # Write spend before IDs: a crash in between reprocesses the calls without double counting.
        appended_spend = self._spend.add(batch_id, batch_spend)
        self._note_charged(batch_id, new_calls)
        monthly_spend = (
            self._spend.merge(
                self._spend.read(months).join(
                    appended_spend, _ACCOUNT_MONTH_KEYS, "left_semi"
                )
            )
            .join(self._budgets, "customer_id")
            .withColumn("spend_usd", col("micros") / MICROS_PER_DOLLAR)
        )
        self._overruns.keep_where(
            batch_id, monthly_spend, is_over_budget(col("micros"))
        )

    def read(self) -> DataFrame:
        return self._overruns.read()

    def _note_charged(self, batch_id: str, calls: DataFrame) -> None:
        self._charged.add(batch_id, calls)


class RevisedSpendStream(StreamJob):
    """Incrementally update customer totals from a change feed of refunds, ratings and deletions.

    Each applied revision subtracts the call's previous version and adds the new one, so other
    calls are not re-aggregated and only the affected ID ranges are read.
    """

    name = "revised_spend"
    landing_schema = schemas.LOG_REVISIONS
    columns = ("revision_id", "is_deleted", "log_id", *_REVISABLE_COLUMNS)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._calls = VersionedTable(
            self.home, "calls", CALL_REVISIONS.only(*_REVISABLE_COLUMNS)
        )
        self._totals = UpsertTable(self.home, "totals", _TOTALS_SCHEMA, ["customer_id"])
        self._merge = sum_by_keys(["customer_id"])

    def initialise(self, logs: DataFrame) -> None:
        """Write the initial snapshot of calls and their totals, unless already initialised."""
        self._calls.initialise(deduplicate_calls(logs, *_REVISABLE_COLUMNS))
        self._totals.initialise(
            self._merge(_compute_call_deltas(self._calls.read(), 1))
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        applied_revisions = self._calls.apply(batch_id, batch_df)
        old_versions = self._calls.replaced_by(batch_id)
        new_versions = applied_revisions.filter(~is_deletion())
        deltas = materialize(
            self._merge(
                _compute_call_deltas(old_versions, -1).unionByName(
                    _compute_call_deltas(new_versions, 1)
                )
            )
        )
        affected_totals = self._totals.read().join(deltas, "customer_id", "left_semi")
        updated_totals = self._merge(affected_totals.unionByName(deltas))
        self._totals.upsert(batch_id, updated_totals, delete_if=col("calls") == 0)

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "customer_id",
            col("calls").alias("total_calls"),
            col("spend").cast("double").alias("total_spend_usd"),
            try_divide("csat_sum", "ratings").alias("avg_csat"),
        )


def _compute_call_deltas(calls: DataFrame, sign: int) -> DataFrame:
    """Return each call's delta to its customer's totals; ``sign`` is 1 to add or -1 to retract."""
    return calls.filter(all_not_null("customer_id")).select(
        "customer_id",
        lit(sign).cast("long").alias("calls"),
        (sign * zero_if_null("cost_usd")).cast(_MONEY_TYPE).alias("spend"),
        (sign * zero_if_null("csat_score")).alias("csat_sum"),
        (sign * isnotnull("csat_score").cast("long")).alias("ratings"),
    )
