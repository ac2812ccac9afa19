"""Appending to a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 500, max_connections: int | None = None) -> None:
    """Append rows to ``table``, columns matched by name, ``batch_size`` rows per JDBC batch.

    ``max_connections`` caps how many tasks write at once (``numPartitions``),
    so a wide cluster does not open thousands of connections to one database.
    Appends are at-least-once: a retried append can repeat rows, which the
    users-table clean-up removes.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if max_connections:
        props["numPartitions"] = str(max_connections)
    df.write.jdbc(url=url, table=table, mode="append", properties=props)
