"""Explicit schemas for the input and curated tables, so jobs do not rely on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INFERENCE_LOGS = build_schema(
    log_id=STRING,
    timestamp=TIMESTAMP,
    customer_id=LONG,
    model=STRING,
    use_case=STRING,
    input_tokens=LONG,
    output_tokens=LONG,
    total_tokens=LONG,
    latency_ms=DOUBLE,
    cost_usd=DOUBLE,
    error_type=STRING,
    csat_score=LONG,
    is_success=LONG,
)

CUSTOMER_PROFILES = build_schema(
    customer_id=LONG,
    company=STRING,
    industry=STRING,
    plan=STRING,
    signup_date=DATE,
    region=STRING,
    monthly_budget_usd=DOUBLE,
    is_churned=LONG,
)

MODEL_EXPERIMENTS = build_schema(
    experiment_id=STRING,
    model=STRING,
    variant=STRING,
    start_date=DATE,
    duration_days=LONG,
    metric=STRING,
    baseline_value=DOUBLE,
    treatment_value=DOUBLE,
    p_value=DOUBLE,
    significant=LONG,
)

MODEL_CATALOG = build_schema(
    model=STRING, cost_per_1k=DOUBLE, avg_latency_ms=DOUBLE, weight=DOUBLE
)

LOG_REVISIONS = StructType(
    [
        *build_schema(revision_id=LONG, received_at=TIMESTAMP, is_deleted=LONG),
        *INFERENCE_LOGS,
    ]
)

PROFILE_UPDATES = StructType(
    [
        *build_schema(update_id=LONG, changed_at=TIMESTAMP, is_deleted=LONG),
        *CUSTOMER_PROFILES,
    ]
)

PARTNER_CALLS = StructType([*build_schema(call_id=LONG), *INFERENCE_LOGS[1:]])

ACCOUNT_REVIEWS = build_schema(
    review_id=LONG, customer_id=LONG, period_start=DATE, period_end=DATE, verdict=STRING
)

CSV_LINES = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

DAILY_METRICS = build_schema(
    date=DATE,
    model=STRING,
    total_calls=LONG,
    success_calls=LONG,
    total_tokens=LONG,
    avg_latency_ms=DOUBLE,
    p95_latency_ms=DOUBLE,
    total_cost_usd=DOUBLE,
    avg_csat=DOUBLE,
    error_rate_pct=DOUBLE,
)

USECASE_PERFORMANCE = build_schema(
    use_case=STRING,
    model=STRING,
    calls=LONG,
    avg_input_tokens=DOUBLE,
    avg_output_tokens=DOUBLE,
    avg_latency_ms=DOUBLE,
    avg_cost_usd=DOUBLE,
    avg_csat=DOUBLE,
    success_rate=DOUBLE,
)

CALLER_USAGE = build_schema(
    customer_id=LONG,
    total_calls=LONG,
    total_tokens=LONG,
    total_spend_usd=DOUBLE,
    avg_csat=DOUBLE,
    error_rate=DOUBLE,
    favourite_model=STRING,
    top_use_case=STRING,
)

CUSTOMER_USAGE = StructType([*CUSTOMER_PROFILES, *CALLER_USAGE[1:]])

# Values the service emits for a call's use_case and error_type, and for a profile's plan.
USE_CASES = (
    "chat",
    "summarisation",
    "code_gen",
    "classification",
    "extraction",
    "qa",
    "translation",
)
ERROR_TYPES = ("timeout", "rate_limit", "context_length", "server_error")
PLANS = ("free_tier", "starter", "growth", "enterprise")
