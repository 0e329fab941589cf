"""Read and write named Parquet tables in a warehouse directory."""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from callmetry.sources.filesystem import HadoopPath
from callmetry.sources.scratch import create_scratch_dir

# Marker file with the ID of a warehouse's latest load, or of the load that completed a table.
LOAD_ID_MARKER = "_load_id"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class Warehouse:
    """Plain Parquet tables under ``root``, readable by any other tool."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in scratch space if no root is given."""
        return cls(spark, root or create_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return the directory path of a table."""
        return f"{self.root}/{name}"

    def location(self, name: str) -> HadoopPath:
        """Return the Hadoop path of a file or directory in the warehouse."""
        return HadoopPath(self.spark, self.path(name))

    def below(self, name: str) -> "Warehouse":
        """Return a nested warehouse rooted at the subdirectory ``name``."""
        return Warehouse(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` to avoid opening files for schema inference."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if self.location(name).exists():
            return self.read(name, schema)
        return create_empty_df(self.spark, schema)

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite an entire table.

        Set ``clustered`` to skip the shuffle when each task already holds few table partitions.
        """
        writer = _build_writer(df, partition_by, clustered).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path(name))
        self.location(name).note_as_own()

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an entire table and read it back."""
        self.overwrite(name, df, partition_by)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table."""
        # Hadoop commits all task output under its attempt ID, including output left by a
        # previously failed application. A random attempt ID excludes that stale output.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._write_into(
            name, _build_writer(df, partition_by).options(**attempt_conf).mode("append")
        )

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = _build_writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        self._write_into(name, writer.mode("overwrite"))

    def _write_into(self, name: str, writer: DataFrameWriter) -> None:
        """Write into a table's directory, marking it as owned by this run only if it is new."""
        is_new = not self.location(name).exists()
        writer.parquet(self.path(name))
        if is_new:
            self.location(name).note_as_own()


def _build_writer(
    df: DataFrame, partition_by: str | None, clustered: bool = False
) -> DataFrameWriter:
    """Build a writer that avoids small files and splits large partitions across tasks."""
    if partition_by is None:
        return df.write
    clustered_df = df if clustered else df.hint("rebalance", partition_by)
    return clustered_df.write.partitionBy(partition_by)


def get_partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Return the sorted distinct partition values in ``df``, for partition pruning.

    The values are days or months, so there are few enough to collect to the driver.
    """
    return sorted(df.agg(collect_set(partition_col)).first()[0])
