"""Jobs over the users table: domains, demographics, data-quality checks, duplicates and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamload.operators import people
from streamload.operators.records import encode_records
from streamload.plans.inputs import Inputs
from streamload.workspace import run_folder


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).loaded_users


def email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's email with its lower-cased domain."""
    return people.with_domain(_users(spark, folder))


def top_email_domains(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The email domains used by the most distinct people."""
    return people.top_domains(_users(spark, folder), k)


def users_by_country_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people per country and gender, from each person's latest row."""
    return people.by_country_gender(_users(spark, folder))


def age_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """People per ten-year age band with the band's mean age."""
    return people.age_bands(_users(spark, folder))


def duplicate_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of rows that look like one person under two uuids."""
    return people.duplicate_candidates(_users(spark, folder))


def identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's person: the smallest id among rows linked by uuid, email or phone, transitively."""
    return people.resolve_identities(_users(spark, folder))


def impute_gender_by_first_name(spark: SparkSession, folder: str) -> DataFrame:
    """Gender filled from first names where it is missing, with the evidence behind each guess."""
    return people.impute_gender(_users(spark, folder))


def uuid_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Uuids that are not in canonical form, fixable or not."""
    return people.uuid_problems(_users(spark, folder))


def email_syntax_check(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that are malformed or not in trimmed lower-case form."""
    return people.email_problems(_users(spark, folder))


def phone_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Phone and cell numbers as digits, flagged when empty or too long."""
    return people.phone_digits(_users(spark, folder))


def age_dob_consistency(spark: SparkSession, folder: str, as_of: str = "2026-03-16") -> DataFrame:
    """Rows whose age disagrees with their date of birth by more than a year."""
    return people.age_mismatches(_users(spark, folder), as_of)


def users_table_dedupe(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The users table without all-NULL rows and repeats of earlier rows, rewritten and read back."""
    inp = Inputs(spark, folder)
    cleaned = people.dedupe_table(inp.loaded_users, inp.columns)
    out = path or run_folder(spark, "users-deduped")
    cleaned.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("id", *inp.columns)


def encode_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users rows as topic records: the uuid as key and a JSON value of the data columns."""
    inp = Inputs(spark, folder)
    return encode_records(inp.loaded_users, inp.columns, key_column="uuid").select("id", "key", "value")


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.
# White space is trimmed the way the jobs trim it: any leading or trailing space characters.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _fold(x: str) -> str:
    return "lower(" + _TRIM.format(x=x) + ")"


EMAIL_DOMAIN_SQL = """
SELECT id, email,
       CASE WHEN strpos(email, '@') > 0 AND length(string_split(email, '@')[-1]) > 0
            THEN lower(string_split(email, '@')[-1]) END AS email_domain
FROM loaded_users
"""

TOP_EMAIL_DOMAINS_SQL = f"""
WITH b AS (SELECT DISTINCT {_fold("string_split(email, '@')[-1]")} AS domain, {_fold("uuid")} AS person
           FROM loaded_users WHERE email IS NOT NULL AND uuid IS NOT NULL AND strpos(email, '@') > 0),
     c AS (SELECT domain, count(*) AS n_people FROM b WHERE length(domain) > 0 GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY n_people DESC, domain) AS INTEGER) AS rank, domain, n_people
FROM c ORDER BY n_people DESC, domain LIMIT 10
"""

USERS_BY_COUNTRY_GENDER_SQL = f"""
WITH p AS (SELECT {_fold("uuid")} AS person, arg_max(struct_pack(country := country, gender := gender), id) AS r
           FROM loaded_users WHERE uuid IS NOT NULL GROUP BY 1)
SELECT r.country AS country, r.gender AS gender, count(*) AS n_people FROM p GROUP BY 1, 2
"""

AGE_BAND_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT {_fold("uuid")} AS person, arg_max(age, id) AS age
           FROM loaded_users WHERE uuid IS NOT NULL AND age IS NOT NULL GROUP BY 1)
SELECT CAST(10 * floor(age / 10) AS INTEGER) AS band_start, count(*) AS n_people, avg(age) AS mean_age
FROM p GROUP BY 1
"""

DUPLICATE_PERSON_CANDIDATES_SQL = f"""
WITH b AS (SELECT id, uuid, lower({_TRIM.format(x="name_first")}) AS f, lower({_TRIM.format(x="name_last")}) AS l,
                  dob_date AS d, replace({_fold("uuid")}, '-', '') AS u
           FROM loaded_users
           WHERE uuid IS NOT NULL AND name_first IS NOT NULL AND name_last IS NOT NULL AND dob_date IS NOT NULL)
SELECT a.id AS id_a, b2.id AS id_b, a.uuid AS uuid_a, b2.uuid AS uuid_b
FROM b a JOIN b b2 ON a.f = b2.f AND a.l = b2.l AND a.d = b2.d AND a.id < b2.id AND a.u <> b2.u
"""

UUID_FORMAT_CHECK_SQL = f"""
WITH b AS (SELECT id, uuid, {_fold("uuid")} AS k FROM loaded_users WHERE uuid IS NOT NULL),
     s AS (SELECT id, uuid,
                  CASE WHEN regexp_full_match(uuid, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN 'ok'
                       WHEN regexp_full_match(k, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN 'fixable'
                       WHEN regexp_full_match(k, '[0-9a-f]{{32}}') THEN 'fixable' ELSE 'invalid' END AS status,
                  CASE WHEN regexp_full_match(k, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN k
                       WHEN regexp_full_match(k, '[0-9a-f]{{32}}')
                       THEN substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-' || substr(k, 13, 4) || '-' || substr(k, 17, 4) || '-' || substr(k, 21, 12)
                  END AS normalized
           FROM b)
SELECT id, uuid, status, normalized FROM s WHERE status <> 'ok'
"""

EMAIL_SYNTAX_CHECK_SQL = f"""
WITH b AS (SELECT id, email, {_fold("email")} AS normalized FROM loaded_users WHERE email IS NOT NULL),
     v AS (SELECT id, email, normalized,
                  regexp_full_match(normalized, '[^@]+@[\\p{{L}}\\p{{N}}-]+(\\.[\\p{{L}}\\p{{N}}-]+)*') AS valid FROM b)
SELECT id, email, normalized, valid FROM v WHERE NOT valid OR normalized <> email
"""

PHONE_NORMALIZE_SQL = """
WITH d AS (SELECT id, phone, cell, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS pd,
                  nullif(regexp_replace(cell, '[^0-9]', '', 'g'), '') AS cd FROM loaded_users)
SELECT id, pd AS phone_digits, cd AS cell_digits,
       CASE WHEN phone IS NOT NULL THEN coalesce(length(pd), 0) BETWEEN 6 AND 15 END AS phone_ok,
       CASE WHEN cell IS NOT NULL THEN coalesce(length(cd), 0) BETWEEN 6 AND 15 END AS cell_ok
FROM d
"""

AGE_DOB_CONSISTENCY_SQL = """
WITH b AS (SELECT id, age, CAST(timezone('UTC', dob_date) AS DATE) AS born, DATE '2026-03-16' AS as_of_day
           FROM loaded_users WHERE dob_date IS NOT NULL AND age IS NOT NULL),
     k AS (SELECT *, month(born) = 2 AND day(born) = 29 AND NOT ((year(as_of_day) % 4 = 0 AND year(as_of_day) % 100 <> 0) OR year(as_of_day) % 400 = 0) AS shift FROM b),
     i AS (SELECT id, age,
                  CAST(year(as_of_day) - year(born)
                       - CASE WHEN (month(as_of_day), day(as_of_day)) < (CASE WHEN shift THEN 3 ELSE month(born) END,
                                                               CASE WHEN shift THEN 1 ELSE day(born) END)
                              THEN 1 ELSE 0 END AS INTEGER) AS implied_age FROM k)
SELECT id, age, implied_age FROM i WHERE abs(age - implied_age) > 1
"""

USERS_TABLE_DEDUPE_SQL = """
SELECT min(id) AS id, gender, name_title, name_first, name_last, street_number, street_name, city, state, country,
       postcode, email, uuid, dob_date, age, phone, cell, picture_large
FROM loaded_users
WHERE NOT (gender IS NULL AND name_title IS NULL AND name_first IS NULL AND name_last IS NULL AND street_number IS NULL
           AND street_name IS NULL AND city IS NULL AND state IS NULL AND country IS NULL AND postcode IS NULL
           AND email IS NULL AND uuid IS NULL AND dob_date IS NULL AND age IS NULL AND phone IS NULL AND cell IS NULL
           AND picture_large IS NULL)
GROUP BY ALL
"""
