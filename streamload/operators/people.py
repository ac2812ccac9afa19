"""Questions about the people in the users table: domains, demographics, duplicates, identities.

A person is a uuid after trimming and lower-casing.  When a person has several
rows, the row with the largest id is their current one; it is picked with
``max_by``, a partial aggregate, so a uuid holding a tenth of the table is
reduced on every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamload.functions.text import (
    ascii_digits, canonical_uuid, email_domain, fold, strip_space,
)
from streamload.functions.time import utc_date, whole_years


def with_domain(users: DataFrame) -> DataFrame:
    return users.select("id", "email", email_domain(F.col("email")).alias("email_domain"))


def top_domains(users: DataFrame, k: int = 10) -> DataFrame:
    """The k email domains with most distinct people (ties by domain), ranked from 1."""
    base = users.where(F.col("email").isNotNull() & F.col("uuid").isNotNull()).select(
        F.when(F.instr("email", "@") > 0, fold(F.substring_index("email", "@", -1))).alias("domain"),
        fold(F.col("uuid")).alias("person"))
    base = base.where(F.col("domain").isNotNull() & (F.length("domain") > 0))
    counts = base.distinct().groupBy("domain").agg(F.count(F.lit(1)).alias("n_people"))
    top = counts.orderBy(F.col("n_people").desc(), F.col("domain")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_people").desc(), F.col("domain")))
    return top.select(rank.cast("int").alias("rank"), "domain", "n_people")


def current_rows(users: DataFrame, columns: Sequence[str], where=None) -> DataFrame:
    """Each person's row with the largest id (among rows passing ``where``), as ``person`` plus columns."""
    base = users.where(F.col("uuid").isNotNull())
    if where is not None:
        base = base.where(where)
    base = base.withColumn("person", fold(F.col("uuid")))
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("id"))
    return base.groupBy("person").agg(latest.alias("_row")).select("person", "_row.*")


def by_country_gender(users: DataFrame) -> DataFrame:
    current = current_rows(users, ["country", "gender"])
    return current.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("n_people"))


def age_bands(users: DataFrame, width: int = 10) -> DataFrame:
    current = current_rows(users, ["age"], where=F.col("age").isNotNull())
    band = (F.floor(F.col("age") / F.lit(width)) * width).cast("int")
    return current.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_people"), F.avg("age").cast("double").alias("mean_age"))


def duplicate_candidates(users: DataFrame) -> DataFrame:
    """Pairs of rows (id_a < id_b) with equal names and birth date but different uuids.

    Distinct uuids of the same name and birth date are paired first, and the
    rows of each are joined to the pairs, so a uuid with very many rows meets
    only those of others.  The output itself is all qualifying pairs.
    """
    base = users.where(F.col("uuid").isNotNull() & F.col("name_first").isNotNull()
                       & F.col("name_last").isNotNull() & F.col("dob_date").isNotNull()).select(
        "id", "uuid", F.lower(strip_space(F.col("name_first"))).alias("_f"),
        F.lower(strip_space(F.col("name_last"))).alias("_l"), F.col("dob_date").alias("_d"),
        F.regexp_replace(fold(F.col("uuid")), "-", "").alias("_u"))
    key = ["_f", "_l", "_d"]
    people = base.select(*key, "_u").distinct()
    pairs = people.withColumnRenamed("_u", "_u1").join(people.withColumnRenamed("_u", "_u2"), key).where("_u1 < _u2")

    def rows(side: int) -> DataFrame:
        return base.select(*key, F.col("_u").alias(f"_u{side}"), F.struct("id", "uuid").alias(f"_r{side}"))
    both = pairs.join(rows(1), [*key, "_u1"]).join(rows(2), [*key, "_u2"]).where("_r1.id != _r2.id")
    first, second = F.least("_r1", "_r2"), F.greatest("_r1", "_r2")
    return both.select(first["id"].alias("id_a"), second["id"].alias("id_b"), first["uuid"].alias("uuid_a"), second["uuid"].alias("uuid_b"))


def _link_keys(users: DataFrame) -> DataFrame:
    """(id, key) pairs: a row's normalised uuid, email and phone (6+ digits) as typed keys."""
    u = F.regexp_replace(fold(F.col("uuid")), "-", "")
    e = fold(F.col("email"))
    p = ascii_digits(F.col("phone"))
    keys = F.array(
        F.when(F.col("uuid").isNotNull(), F.concat(F.lit("u:"), u)),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), e)),
        F.when(F.length(p) >= 6, F.concat(F.lit("p:"), p)),
    )
    return users.select("id", F.explode(F.array_compact(keys)).alias("key"))


def resolve_identities(users: DataFrame) -> DataFrame:
    """Connected components of rows linked by a shared normalised uuid, email or phone.

    Label propagation on the bipartite graph of rows and keys: every key takes
    the smallest label of its rows, every row the smallest label of its keys,
    and then the label of the row its label names (pointer jumping, which
    shortens long chains of links in a few rounds), until nothing changes.
    The aggregation steps are partial (a key shared
    by a tenth of all rows is pre-reduced on each task), and the lineage is cut
    with reliable checkpoints so long chains neither grow the plan nor depend
    on executors that may be lost.  Each row's person_id is the smallest id of
    its component.
    """
    from streamload.workspace import checkpoint_root

    checkpoint_root(users.sparkSession)
    edges = _link_keys(users).checkpoint()
    labels = users.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        key_min = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(key_min, "key").groupBy("id").agg(F.min("klabel").alias("candidate"))
        updated = (labels.join(proposed, "id", "left")
                   .select("id", F.least("label", F.coalesce("candidate", "label")).alias("label"),
                           (F.coalesce("candidate", "label") < F.col("label")).alias("_changed")))
        hop = updated.select(F.col("id").alias("_via"), F.col("label").alias("_hop"))
        updated = (updated.join(hop, F.col("label") == F.col("_via"), "left")
                   .select("id", F.least("label", F.coalesce("_hop", "label")).alias("label"),
                           (F.col("_changed") | (F.coalesce("_hop", "label") < F.col("label"))).alias("_changed")))
        updated = updated.checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("id", "label")
        if changed == 0:
            break
    return labels.select("id", F.col("label").alias("person_id"))


def normalise_first_name(name):
    return F.lower(strip_space(name))


def _majority(labelled: DataFrame, key: str, min_support: int) -> DataFrame:
    """Per value of ``key``: the gender with a strict majority of its labelled rows, share and support."""
    votes = labelled.groupBy(key, "_g").agg(F.count(F.lit(1)).alias("_n"))
    per_key = votes.groupBy(key).agg(
        F.max_by(F.struct("_g", "_n"), F.struct("_n", "_g")).alias("_top"),
        F.sum("_n").alias("_total"), F.max("_n").alias("_best"))
    return per_key.where((F.col("_best") * 2 > F.col("_total")) & (F.col("_total") >= min_support)).select(
        key, F.col("_top._g").alias(f"{key}_gender"),
        (F.col("_best") / F.col("_total")).cast("double").alias(f"{key}_conf"), F.col("_total").alias(f"{key}_support"))


def impute_gender(users: DataFrame, min_support: int = 1, suffix_support: int = 5, train=None) -> DataFrame:
    """Fill missing gender from first names learnt on labelled rows.

    For each normalised first name the labelled rows vote; the value with a
    strict majority wins, with its share as confidence.  A name without such
    a majority falls back to the vote of all labelled names sharing its last
    two letters (``basis`` tells which was used).  Rows with a gender keep
    it.  ``train`` restricts learning to rows passing a condition, which is
    how accuracy is measured on held-out rows.  Both models are aggregations
    (one row per name or suffix), so a very common name is pre-counted on
    every task.
    """
    base = users.withColumn("_name", normalise_first_name(F.col("name_first"))).withColumn(
        "_suffix", F.when(F.length("_name") >= 2, F.substring("_name", -2, 2)))
    labelled = base.where(F.col("gender").isNotNull() & F.col("_name").isNotNull() & (F.length("_name") > 0))
    if train is not None:
        labelled = labelled.where(train)
    labelled = labelled.withColumn("_g", F.lower(strip_space(F.col("gender"))))
    by_name = _majority(labelled, "_name", min_support)
    by_suffix = _majority(labelled.where(F.col("_suffix").isNotNull()), "_suffix", suffix_support)
    out = base.join(by_name, "_name", "left").join(by_suffix, "_suffix", "left")
    use_name = F.col("_name_gender").isNotNull()
    predicted = F.when(use_name, F.col("_name_gender")).otherwise(F.col("_suffix_gender"))
    basis = F.when(use_name, F.lit("name")).when(F.col("_suffix_gender").isNotNull(), F.lit("suffix"))
    confidence = F.when(use_name, F.col("_name_conf")).otherwise(F.col("_suffix_conf"))
    support = F.when(use_name, F.col("_name_support")).otherwise(F.col("_suffix_support"))
    filled = F.coalesce(F.col("gender"), predicted)
    source = (F.when(F.col("gender").isNotNull(), F.lit("observed"))
              .when(predicted.isNotNull(), F.lit("imputed")).otherwise(F.lit("unknown")))
    return out.select("id", "name_first", "gender", predicted.alias("predicted_gender"), filled.alias("gender_filled"),
                      source.alias("source"), basis.alias("basis"), confidence.alias("confidence"),
                      F.coalesce(support, F.lit(0)).cast("long").alias("support"))


def uuid_problems(users: DataFrame) -> DataFrame:
    """Rows whose uuid is not canonical: 'fixable' with its canonical form, or 'invalid'."""
    from streamload.functions.text import CANONICAL_UUID

    base = users.where(F.col("uuid").isNotNull())
    fixed = canonical_uuid(F.col("uuid"))
    status = (F.when(F.col("uuid").rlike(CANONICAL_UUID), F.lit("ok"))
              .when(fixed.isNotNull(), F.lit("fixable")).otherwise(F.lit("invalid")))
    out = base.select("id", "uuid", status.alias("status"), fixed.alias("normalized"))
    return out.where(F.col("status") != "ok")


# An email: something before one '@', then dot-separated labels of letters, digits or '-'.
_EMAIL = r"^[^@]+@[\p{L}\p{N}-]+(\.[\p{L}\p{N}-]+)*$"


def email_problems(users: DataFrame) -> DataFrame:
    """Rows whose email is malformed or differs from its trimmed lower-case form."""
    base = users.where(F.col("email").isNotNull())
    norm = fold(F.col("email"))
    out = base.select("id", "email", norm.alias("normalized"), norm.rlike(_EMAIL).alias("valid"))
    return out.where(~F.col("valid") | (F.col("normalized") != F.col("email")))


def phone_digits(users: DataFrame) -> DataFrame:
    """Phone and cell as ASCII digits, flagged ok when they hold 6 to 15 digits."""
    def ok(src, digits):
        n = F.coalesce(F.length(digits), F.lit(0))
        return F.when(src.isNotNull(), (n >= 6) & (n <= 15))
    pd_, cd = ascii_digits(F.col("phone")), ascii_digits(F.col("cell"))
    return users.select("id", pd_.alias("phone_digits"), cd.alias("cell_digits"),
                        ok(F.col("phone"), pd_).alias("phone_ok"), ok(F.col("cell"), cd).alias("cell_ok"))


def age_mismatches(users: DataFrame, as_of: str = "2026-03-16") -> DataFrame:
    """Rows whose stated age differs by more than one year from the age their birth date implies."""
    implied = whole_years(utc_date(F.col("dob_date")), F.to_date(F.lit(as_of)))
    base = users.where(F.col("dob_date").isNotNull() & F.col("age").isNotNull()).select(
        "id", "age", implied.alias("implied_age"))
    return base.where(F.abs(F.col("age") - F.col("implied_age")) > 1)


def dedupe_table(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop all-NULL rows and rows equal (NULL equal to NULL) to a row with a smaller id.

    Grouping by all data columns treats NULLs as equal and keeps the smallest
    id of each group; the aggregation is partial, so repeats are removed on
    each task before the shuffle.
    """
    all_null = F.lit(True)
    for c in columns:
        all_null = all_null & F.col(c).isNull()
    kept = users.where(~all_null).groupBy(*columns).agg(F.min("id").alias("id"))
    return kept.select("id", *columns)
