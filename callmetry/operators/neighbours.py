"""Look up each row's successor within a maximum time gap."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, sequence, struct, when

from callmetry.functions.calendar import epoch_micros, duration_to_micros, time_bucket
from callmetry.functions.nulls import zero_if_null
from callmetry.functions.numbers import floor_divide
from callmetry.operators import scans
from callmetry.operators.lookups import get_shuffle_partitions

_MAX_GAPS_PER_SLICE = 15

# Any task can sort this many rows, so slices up to this size never count as skewed.
_SKEW_THRESHOLD_ROWS = 100_000


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys``, ordered by ``time`` and then by the unique ``tiebreak``.

    Attributes:
        reach: The maximum time gap at which two consecutive rows count as neighbours.
    """

    keys: Sequence[str]
    time: str
    tiebreak: str
    reach: timedelta

    def is_crowded(self, df: DataFrame) -> bool:
        """Return whether any time slice is skewed, with more rows than one task should sort."""
        slice_counts = df.groupBy(
            time_bucket(self.time, self.reach * _MAX_GAPS_PER_SLICE)
        ).count()
        max_count, total_count = slice_counts.agg(
            zero_if_null(F.max("count")), zero_if_null(F.sum("count"))
        ).first()
        return max_count > max(
            _SKEW_THRESHOLD_ROWS, total_count / get_shuffle_partitions(df)
        )

    def with_next(
        self, df: DataFrame, value: Column, output_col: str, *, crowded: bool
    ) -> DataFrame:
        """Add the ``value`` of the group's next row as ``output_col``, if it is within ``reach``.

        No task sorts a whole group. Rows are normally partitioned by time slice, which takes one
        shuffle. Set ``crowded`` for skewed data to use evenly sized blocks instead, which costs
        more but splits any burst.
        """
        with_micros = df.withColumn("_moment", epoch_micros(self.time))
        add_lead = self._follow_in_blocks if crowded else self._follow_in_slices
        with_lead = add_lead(with_micros, struct("_moment", value.alias("value")))
        is_within_gap = col("_next._moment") - col("_moment") <= duration_to_micros(
            self.reach
        )
        next_value = when(is_within_gap, col("_next.value"))
        return with_lead.select(*df.columns, next_value.alias(output_col))

    def _follow_in_slices(self, df: DataFrame, payload: Column) -> DataFrame:
        """Compute ``lead`` per time slice, overlapping the next slice to cover the boundary."""
        time_micros = col("_moment")
        max_gap = duration_to_micros(self.reach)
        current_slice = floor_divide(time_micros, max_gap * _MAX_GAPS_PER_SLICE)
        earliest_slice = floor_divide(
            time_micros - max_gap, max_gap * _MAX_GAPS_PER_SLICE
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            time_micros, self.tiebreak
        )
        return (
            df.withColumn("_slice", explode(sequence(earliest_slice, current_slice)))
            .withColumn("_next", lead(payload).over(slice_window))
            .filter(col("_slice") == current_slice)
        )

    def _follow_in_blocks(self, df: DataFrame, payload: Column) -> DataFrame:
        order_columns = ["_moment", self.tiebreak]
        blocks = scans.with_even_blocks(df, self.keys, order_columns)
        return scans.scan(
            blocks, self.keys, order_columns, _next=scans.lead_value(payload)
        )
