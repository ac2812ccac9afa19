"""streamload: load nested JSON topic records into clean, typed tables with Spark.

The package turns a log of JSON messages (Kafka's seven source columns) into a
flat, typed ``users`` table: it decodes and parses payloads against a declared
schema, flattens the first profile of each envelope, sets aside payloads that
are malformed or break the target table's limits, assigns growing surrogate
ids and appends the rest with retries, fallbacks and checkpoints.  Every step
is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function over built-in
Spark expressions, so one code path serves batch backfills and Structured
Streaming micro-batches alike.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
