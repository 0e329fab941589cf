"""Model reliability metrics: errors, incidents, tail latency and capacity."""
