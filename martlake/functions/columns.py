"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses the source systems use, in upper case.
ORDER_STATUSES = ("COMPLETE", "PENDING", "SHIPPED", "CANCELLED", "REFUNDED", "ON_HOLD")

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_time(extract_date: str | Column) -> Column:
    """Midnight UTC of a date as a zone-aware timestamp, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(col(extract_date)).cast("long") * F.lit(86400))


def date_of_utc(ts: str | Column) -> Column:
    """The UTC calendar date of a zone-aware timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def ntz_as_utc(ts: str | Column) -> Column:
    """Read a zone-less timestamp as UTC, giving a zone-aware timestamp."""
    c = col(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )


def month_start(ts: str | Column) -> Column:
    return F.trunc(col(ts).cast("date"), "month")


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def same_key(left, right, keys: tuple[str, ...] | list[str]) -> Column:
    """Null-safe equality over a composite key: a NULL key matches a NULL key."""
    return all_of([left[k].eqNullSafe(right[k]) for k in keys])


def nulls_last_struct(cols: list[str | Column], prefix: str = "o") -> Column:
    """A struct that sorts rows by ``cols`` ascending with NULLs last.

    Each column becomes an (is-null, value) pair, so comparing the structs
    (for example with ``min``) orders non-NULL values first.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(col(c).isNull().alias(f"{prefix}{i}n"))
        fields.append(col(c).alias(f"{prefix}{i}v"))
    return F.struct(*fields)


def changed(old, new, tracked: tuple[str, ...], null_safe: bool = True) -> Column:
    """True when a tracked column differs between two rows.

    ``null_safe`` treats NULL versus a value as a change; without it the
    test is SQL ``<>``, which cannot see changes to or from NULL.
    """
    if null_safe:
        return any_of([~old[c].eqNullSafe(new[c]) for c in tracked])
    return F.coalesce(any_of([old[c] != new[c] for c in tracked]), F.lit(False))


def surrogate_key(keys: tuple[str, ...] | list[str], effective_from: str | Column) -> Column:
    """A per-version key that is stable across reruns and independent of partitioning.

    It hashes the natural key with the version's start time. NULL key parts
    are encoded apart from every value, so (NULL, 1) and ('', 1) differ.
    """
    parts = [F.coalesce(F.concat(F.lit("v"), col(k).cast("string")), F.lit("n")) for k in keys]
    parts.append(F.unix_micros(col(effective_from)).cast("string"))
    return F.md5(F.concat_ws("|", *parts))


def strip(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normalised_status(c: str | Column = "order_status") -> Column:
    return F.upper(strip(c))


def normalised_category(c: str | Column = "category") -> Column:
    return F.lower(strip(c))


def normalised_email(c: str | Column = "email_address") -> Column:
    return F.lower(strip(c))


# local@domain: non-empty local part, a dot inside the domain with a character
# on each side, and no '@' or white space in either part; case-insensitive.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# http:// or https:// followed by at least one character and no white space.
URL_PATTERN = r"^https?://\S+\z"


def email_malformed(c: str | Column = "email_address") -> Column:
    """True for a malformed e-mail; NULL passes (is not counted)."""
    return col(c).isNotNull() & ~strip(c).rlike(EMAIL_PATTERN)


def url_malformed(c: str | Column = "web_address") -> Column:
    return col(c).isNotNull() & ~col(c).rlike(URL_PATTERN)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
