"""Raw data ingestion: parse CSV lines into typed records, validate calls and archive by day."""
