"""Sinks: Parquet folders keyed by batch, retries with fallback, JDBC tables and topics."""
