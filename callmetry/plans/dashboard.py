"""End-to-end pipeline that loads the tables, runs the analysis and publishes chart data."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from callmetry.curated import DAILY_METRICS_TABLE, USECASE_PERFORMANCE_TABLE
from callmetry.curated.tables import CuratedTables
from callmetry.plans.analysis import run_analysis
from callmetry.plans.load import LoadInputs, load_tables
from callmetry.reports.charts import dashboard_points
from callmetry.reports.whatif import WHATIF_TABLE
from callmetry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CHART_TABLE = "dashboard_points"


class StageError(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages do not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"the dashboard refresh failed in its {stage} stage")
        self.stage = stage


def refresh_dashboard(
    inputs: LoadInputs,
    warehouse: Warehouse,
    report_dir: str,
    load_id: str | None = None,
) -> DataFrame:
    """Run the load, analysis and chart stages in order and return the published chart points.

    Stages exchange data only through the warehouse. A failure aborts the run with a
    :class:`StageError`, so charts are never built from stale tables.
    """
    with _stage("load"):
        load_tables(inputs, warehouse, load_id)
    return redraw_dashboard(warehouse, report_dir)


def redraw_dashboard(warehouse: Warehouse, report_dir: str) -> DataFrame:
    """Run only the analysis and chart stages, for a warehouse kept up to date by other jobs."""
    curated = CuratedTables(warehouse)
    with _stage("analysis"):
        run_analysis(warehouse.spark, warehouse.root, report_dir)
    with _stage("charts"):
        points = dashboard_points(
            curated.read(DAILY_METRICS_TABLE),
            curated.read(USECASE_PERFORMANCE_TABLE),
            warehouse.read(WHATIF_TABLE),
        )
        return warehouse.publish(CHART_TABLE, points)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        logger.error("stage %s failed: %s", name, error)
        raise StageError(name) from error
    logger.info("stage %s took %.1f s", name, time.monotonic() - start_time)
