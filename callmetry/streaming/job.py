"""Base class for streaming jobs, providing the file source, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from callmetry import schemas
from callmetry.sources.scratch import scratch_scope
from callmetry.sources.warehouse import Warehouse

# By default, Spark ignores incoming files with a modification time more than a week old.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its own tables and checkpoint in the warehouse subdirectory ``name``.

    On restart, Spark replays the uncommitted micro-batch with the same ID and rows. Each step of
    :meth:`process` is idempotent per batch ID, so restarting a job on the same warehouse neither
    loses nor duplicates rows.

    Attributes:
        columns: Columns to read from the landing files. Spark cannot prune unused columns
            automatically because it plans the source scan before the batch is processed.
    """

    name: str
    landing_schema: StructType = schemas.INFERENCE_LOGS
    columns: Sequence[str] = ("*",)

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.home = warehouse.below(self.name)

    def session(self) -> SparkSession:
        """Return the session whose configuration the streaming query inherits at startup."""
        return self.spark

    def stream(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Build the streaming DataFrame that feeds :meth:`process`. Reads Parquet by default."""
        return (
            reader.schema(self.landing_schema)
            .parquet(landing_dir)
            .select(*self.columns)
        )

    @abstractmethod
    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the unprocessed files under ``landing_dir``.

        Args:
            trigger_interval: How often to poll for new files, such as ``"5 minutes"``. If omitted,
                the query processes all available files and then stops.
            max_files: Maximum number of files per micro-batch.
        """
        reader = self.session().readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream(reader, landing_dir)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", self.home.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process all available files, then stop."""
        self.start(landing_dir, max_files=max_files).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(str(batch_id), batch_df)
