"""The curated layer: per-call features and the fact and dimension tables used by reports."""

DAILY_METRICS_TABLE = "fact_daily_model_metrics"
CUSTOMER_USAGE_TABLE = "dim_customer_usage"
USECASE_PERFORMANCE_TABLE = "fact_usecase_performance"
EXPERIMENTS_TABLE = "dim_model_experiments"

CALL_TABLES = (DAILY_METRICS_TABLE, CUSTOMER_USAGE_TABLE, USECASE_PERFORMANCE_TABLE)
CURATED_TABLES = (*CALL_TABLES, EXPERIMENTS_TABLE)
