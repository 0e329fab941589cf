"""A warehouse's suppression list of erased customers, applied to all subsequent loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from callmetry import schemas
from callmetry.operators.lookups import broadcast_if_small, left_join_skewed
from callmetry.sources.batch_tables import AppendTable
from callmetry.sources.warehouse import Warehouse


def erased_customers(warehouse: Warehouse) -> AppendTable:
    """Return the table of erased customer IDs, with one row per customer."""
    return AppendTable(
        warehouse, "erased_customers", schemas.build_schema(customer_id=schemas.LONG)
    )


def anonymise_erased_customers(calls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Set ``customer_id`` to null on calls from erased customers, keeping all rows."""
    erased = erased_customers(warehouse)
    if not erased.exists():
        return calls
    flagged = left_join_skewed(
        calls, erased.read().withColumn("_erased", lit(True)), ["customer_id"]
    )
    masked_id = when(isnull("_erased"), col("customer_id"))
    return flagged.withColumn("customer_id", masked_id).select(*calls.columns)


def exclude_erased_customers(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out rows that belong to erased customers."""
    erased = erased_customers(warehouse)
    if "customer_id" not in df.columns or not erased.exists():
        return df
    return df.join(broadcast_if_small(erased.read()), "customer_id", "left_anti")
