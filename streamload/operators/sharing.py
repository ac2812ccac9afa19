"""The users table made fit to share: pseudonyms, coarse attributes and no small groups."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.functions.text import uuid_key
from streamload.workspace import materialize

COARSE = ["country", "gender", "age_band"]


def pseudonym(person: Column, key: bytes) -> Column:
    """A keyed digest (HMAC-SHA-256) of a person's identifier.

    A key in a SQL expression would be written to query plans and event logs;
    here it only travels inside the function.
    """
    @F.arrow_udf(T.StringType())
    def digest(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else hmac.new(key, n.encode(), hashlib.sha256).hexdigest() for n in names.to_pylist()], pa.string())
    return digest(person)


def anonymized(users: DataFrame, key: bytes, k: int = 5) -> DataFrame:
    """One row per person, by the latest details: ``pseudonym``, ``country``, ``gender`` and ``age_band``.

    People whose combination of the three is shared by fewer than ``k`` people
    are left out; NULL is a value of its own.  Rows without a uuid name no person.
    """
    if not key:
        raise ValueError("an empty key would let anyone work out the pseudonyms")
    details = F.struct("country", "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
    people = users.select(uuid_key(F.col("uuid")).alias("_person"), "id", details.alias("_d")).where("_person IS NOT NULL")
    latest = materialize(people.groupBy("_person").agg(F.max_by("_d", "id").alias("_d")).select("_person", "_d.*"))
    large = latest.groupBy(*COARSE).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    same = [latest[c].eqNullSafe(large[c]) for c in COARSE]
    return latest.join(large, same, "left_semi").select(pseudonym(F.col("_person"), key).alias("pseudonym"), *COARSE)
