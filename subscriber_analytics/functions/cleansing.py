"""Cleansing expressions: phones, emails, free text, statuses, amounts, PII.

All are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.functions.exprs import ColumnOrName, col, full_match

PHONE_ACCEPTED = r"\+?[1-9]\d{10,15}"
EMAIL_ACCEPTED = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"

# Status synonyms and the standard status each maps to (after upper-casing
# and trimming).
STATUS_SYNONYMS = {
    "ACTIVE": ("ACTIVE", "A", "1", "TRUE", "YES", "Y"),
    "INACTIVE": ("INACTIVE", "I", "0", "FALSE", "NO", "N"),
    "PENDING": ("PENDING", "P", "WAIT", "WAITING"),
    "CANCELLED": ("CANCELLED", "CANCELED", "C", "CANCEL"),
    "SUSPENDED": ("SUSPENDED", "S", "SUSPEND"),
}

# Keyword rules mapping free-text service names to a standard type; the
# first rule whose keyword occurs in the upper-cased name wins.
SERVICE_TYPE_RULES = (
    ("Internet", ("INTERNET", "BROADBAND")),
    ("Mobile", ("MOBILE", "CELL", "WIRELESS")),
    ("TV", ("TV", "TELEVISION", "CABLE")),
    ("Voice", ("PHONE", "LANDLINE", "VOICE")),
    ("Bundle", ("BUNDLE", "PACKAGE")),
    ("Business Services", ("BUSINESS",)),
    ("Cloud & Data", ("CLOUD", "DATA")),
)


def standardize_phone(phone: ColumnOrName) -> Column:
    """International form of a phone number, or NULL.

    Accepts an optional ``+`` and 11 to 16 digits, the first not 0.  North
    American numbers (11 digits starting with 1) become ``+1`` plus ten
    digits; other accepted numbers become bare digits.  Dashed, spaced and
    10-digit forms are rejected.
    """
    c = col(phone)
    digits = F.regexp_replace(c, r"[^0-9]", "")
    north_american = (F.length(digits) == 10) | ((F.length(digits) == 11) & digits.startswith("1"))
    formatted = F.when(north_american, F.concat(F.lit("+1"), F.substring(digits, -10, 10))).otherwise(digits)
    return F.when(full_match(c, PHONE_ACCEPTED), formatted)


def standardize_email(email: ColumnOrName) -> Column:
    """Lower-cased, trimmed email if shaped like ``local@domain.tld``, else NULL."""
    e = F.lower(F.trim(col(email)))
    return F.when(full_match(e, EMAIL_ACCEPTED), e)


def clean_text(text: ColumnOrName, max_length: int = 255) -> Column:
    """Trim, collapse whitespace runs to one space and cut to ``max_length``.

    Blank text becomes NULL; case is kept.
    """
    t = F.trim(col(text))
    collapsed = F.regexp_replace(t, r"\s+", " ")
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(
        F.substring(collapsed, 1, max_length))


def status_standardization(status: ColumnOrName, status_mapping: dict | None = None) -> Column:
    """Upper-case, trim and map synonyms to a standard status.

    A custom mapping ``{standard: synonyms}`` replaces the default one.
    Unmapped values pass upper-cased; NULL becomes ``UNKNOWN``.
    """
    mapping = status_mapping or STATUS_SYNONYMS
    s = F.upper(F.trim(col(status)))
    out = F.when(s.isNull(), F.lit("UNKNOWN"))
    for standard, synonyms in mapping.items():
        out = out.when(s.isin(list(synonyms)), F.lit(standard))
    return out.otherwise(s)


def amount_standardization(amount: ColumnOrName, currency: ColumnOrName | None = None) -> Column:
    """Negative amounts become 0, NULL stays, the rest rounds to 2 places.

    The currency is accepted for signature compatibility and not used.
    """
    a = col(amount)
    return F.when(a < 0, F.lit(0)).otherwise(F.round(a, 2)).cast("decimal(18,2)")


def date_standardization(value: ColumnOrName) -> Column:
    """A date, or NULL when the text does not parse."""
    return col(value).cast("string").try_cast("date")


def coalesce_chain(columns, default_value: str = "Unknown") -> Column:
    """First column that is non-blank after trimming, trimmed; else the default."""
    parts = [F.nullif(F.trim(col(c)), F.lit("")) for c in columns]
    return F.coalesce(*parts, F.lit(default_value))


def hash_pii(value: ColumnOrName, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt`` + the trimmed, upper-cased value.

    Values that differ only by case or outer spaces share a digest, so
    hashed columns still join across tables.  NULL stays NULL.
    """
    v = col(value).cast("string")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.sha2(F.concat(F.lit(salt), F.upper(F.trim(v))), 256))


def service_type_standardization(service_name: ColumnOrName) -> Column:
    """Standard service type by the first keyword found in the name."""
    n = F.upper(col(service_name))
    out = None
    for label, keywords in SERVICE_TYPE_RULES:
        hit = reduce(lambda a, b: a | b, [n.contains(k) for k in keywords])
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return F.coalesce(out.otherwise(F.lit("Other")), F.lit("Other"))


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Turn empty strings into NULL in every string column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(F.nullif(F.col(field.name), F.lit("")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
