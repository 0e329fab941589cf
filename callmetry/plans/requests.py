"""Run a parameterised report by name, reading only the curated table it depends on."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame

from callmetry.curated import (
    CUSTOMER_USAGE_TABLE,
    DAILY_METRICS_TABLE,
    USECASE_PERFORMANCE_TABLE,
)
from callmetry.curated.tables import CuratedTables
from callmetry.reports import rankings, trends, whatif
from callmetry.sources.csv_files import write_csv
from callmetry.sources.warehouse import Warehouse


class BadRequestError(ValueError):
    """Raised when a request has an unknown report name or an invalid parameter."""


@dataclass(frozen=True)
class ReportSpec:
    """A report's curated source table, build function and parameter parsers."""

    table: str
    build: Callable[..., DataFrame]
    parameters: Mapping[str, Callable[[str], object]] = field(default_factory=dict)


def _count(text: str) -> int:
    if not text.isdecimal():
        raise ValueError(f"{text!r} is not a count")
    return int(text)


def _build_whatif_spec(report_fn: Callable[[DataFrame], DataFrame]) -> ReportSpec:
    """Build the spec for a what-if report, exposing each assumption as a parameter."""

    def build_report(customers: DataFrame, **assumptions: float) -> DataFrame:
        return report_fn(
            whatif.score_customers(customers, whatif.UpliftAssumptions(**assumptions))
        )

    return ReportSpec(
        CUSTOMER_USAGE_TABLE,
        build_report,
        {f.name: float for f in fields(whatif.UpliftAssumptions)},
    )


REPORTS = {
    "model_leaderboard": ReportSpec(DAILY_METRICS_TABLE, rankings.model_leaderboard),
    "csat_trend": ReportSpec(DAILY_METRICS_TABLE, trends.csat_trend),
    "csat_trend_lift": ReportSpec(
        DAILY_METRICS_TABLE,
        lambda daily_metrics: trends.csat_trend_lift(trends.csat_trend(daily_metrics)),
    ),
    "csat_trend_by_model": ReportSpec(DAILY_METRICS_TABLE, trends.csat_trend_by_model),
    "latency_csat_correlation": ReportSpec(
        DAILY_METRICS_TABLE, rankings.latency_csat_correlation
    ),
    "error_rate_heatmap": ReportSpec(
        DAILY_METRICS_TABLE, trends.heatmap_of_months_with_facts
    ),
    "daily_volume": ReportSpec(DAILY_METRICS_TABLE, trends.daily_volume),
    "csat_by_usecase": ReportSpec(USECASE_PERFORMANCE_TABLE, rankings.csat_by_usecase),
    "top_customers_by_spend": ReportSpec(
        CUSTOMER_USAGE_TABLE, rankings.top_customers_by_spend, {"n": _count}
    ),
    "csat_whatif_summary": _build_whatif_spec(whatif.summarise),
    "csat_histogram": _build_whatif_spec(whatif.score_histogram),
    "csat_lift_interval": _build_whatif_spec(whatif.lift_interval),
}


def run_report(
    warehouse: Warehouse, report_dir: str, name: str, *settings: str
) -> DataFrame:
    """Write a report to ``report_dir/name`` as CSV with a header, then read it back and return it.

    Each setting has the form ``parameter=value``. No raw logs are read and no table is modified.
    """
    if name not in REPORTS:
        raise BadRequestError(
            f"there is no report {name}; there are {', '.join(REPORTS)}"
        )
    spec, kwargs = REPORTS[name], {}
    for setting in settings:
        parameter, _, value = setting.partition("=")
        if parameter not in spec.parameters:
            supported_params = ", ".join(spec.parameters) or "none"
            raise BadRequestError(
                f"{name} has no parameter {parameter}; it has {supported_params}"
            )
        try:
            kwargs[parameter] = spec.parameters[parameter](value)
        except ValueError as error:
            raise BadRequestError(f"bad value for {parameter}: {error}") from error
    source_df = CuratedTables(warehouse).read(spec.table)
    return write_csv(spec.build(source_df, **kwargs), f"{report_dir}/{name}")
