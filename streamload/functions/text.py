"""Text helpers that stay inside Spark's JVM expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes to text; each invalid byte sequence becomes U+FFFD.

    ``cast("string")`` keeps invalid bytes as they are and ``make_valid_utf8``
    then substitutes them the way standard UTF-8 decoders do (maximal subparts).
    NULL stays NULL and empty bytes give ''.
    """
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (overlong forms and surrogates are not)."""
    return F.is_valid_utf8(binary.cast("string"))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def fold(text: Column) -> Column:
    """Trimmed, lower-cased form used to compare identifiers such as uuids and emails."""
    return F.lower(strip_space(text))


def uuid_key(uuid: Column) -> Column:
    """Person key of a uuid: trimmed and lower-cased, NULL when nothing is left."""
    k = fold(uuid)
    return F.when(F.length(k) > 0, k)


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@'; NULL without an '@' or with nothing after it."""
    dom = F.substring_index(email, "@", -1)
    return F.when(F.instr(email, "@") > 0, F.when(F.length(dom) > 0, F.lower(dom)))


def ascii_digits(text: Column) -> Column:
    """Only the ASCII digits 0-9 of the text, in order; NULL when there is none."""
    d = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(d) > 0, d)


# Canonical text form of a UUID: 8-4-4-4-12 lower-case hexadecimal digits.
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Same layout in either case, as a target table's UUID check accepts it.
ANY_CASE_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def canonical_uuid(uuid: Column) -> Column:
    """Canonical form of a uuid after trimming and lower-casing, dashes added to 32 bare hex digits.

    NULL when no canonical form can be reached.
    """
    k = fold(uuid)
    dashed = F.concat_ws(
        "-", F.substring(k, 1, 8), F.substring(k, 9, 4), F.substring(k, 13, 4),
        F.substring(k, 17, 4), F.substring(k, 21, 12),
    )
    return (
        F.when(k.rlike(CANONICAL_UUID), k)
        .when(k.rlike(r"^[0-9a-f]{32}\z"), dashed)
    )
