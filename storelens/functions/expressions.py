"""Scalar column expressions used across reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Attribution models and the purchase event each one counts.
ATTRIBUTION_EVENTS = {
    "last_click": "purchase",
    "first_click": "fs_purchase",
    "subscription": "purchase_subscription",
}

# Order statuses that count as paid.
PAID_STATUSES = ("paid", "authorized")

# Subscription order types as stored (the spelling "montly" is the stored text),
# with the output name of each.
SUBSCRIPTION_TYPES = (
    ("first_annual", "first annual subscription"),
    ("first_monthly", "first montly subscription"),
    ("recurring_annual", "recurring annual subscription"),
    ("recurring_monthly", "recurring montly subscription"),
)

NO_CATEGORY = "Sem Categoria"
NOT_SET = "(not set)"
NO_COUPON = "Sem Cupom"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_event(model: str) -> str:
    """The purchase ``event_name`` counted by an attribution model.

    Known model names map to their event; any other text is taken as the event
    name itself.
    """
    return ATTRIBUTION_EVENTS.get(model, model)


def net_revenue(value="value", discounts="total_discounts", shipping="shipping_value") -> Column:
    """Value less discounts plus shipping; NULL only when value is NULL."""
    return col(value) - F.coalesce(col(discounts), F.lit(0.0)) + F.coalesce(col(shipping), F.lit(0.0))


def nan_to_zero(c) -> Column:
    """NULL or NaN becomes 0; infinities are kept."""
    c = col(c)
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def zero_if_null(c) -> Column:
    return F.coalesce(col(c), F.lit(0))


def blank_to(c, label: str | None) -> Column:
    """NULL or '' becomes ``label``."""
    c = col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(label)).otherwise(c)


def null_to(c, label) -> Column:
    return F.coalesce(col(c), F.lit(label))


def empty_to_null(c) -> Column:
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def guarded_ratio(numerator, denominator, scale: float = 1.0, otherwise=0.0) -> Column:
    """``numerator / denominator * scale`` only when the denominator is a
    positive number (NaN is not positive); otherwise ``otherwise``."""
    n, d = col(numerator), col(denominator)
    ok = d.isNotNull() & (d > 0) & ~F.isnan(d.cast("double"))
    value = n.cast("double") / d.cast("double")
    if scale != 1.0:
        value = value * F.lit(float(scale))
    other = F.lit(otherwise).cast("double")
    return F.when(ok, value).otherwise(other)


def round_cents(c) -> Column:
    """Round half up to two decimal places, by the number's printed digits:
    1.005 becomes 1.01 and 248.955 becomes 248.96."""
    return F.round(col(c), 2)


def session_key(first, second) -> Column:
    """Concatenation with no separator; NULL when either part is NULL.

    Integers render as decimal text.  Keys can collide ('1'+'23' = '12'+'3'),
    which is the defined behaviour.
    """
    return F.concat(col(first).cast("string"), col(second).cast("string"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC, independent of the session zone."""
    return F.floor(F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_bucket(ts) -> Column:
    """Whole hours since the epoch: a time bucket that is monotone in ``ts``."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def utc_text(ts) -> Column:
    """An instant as YYYY-MM-DDTHH:MM:SS.ffffff in UTC, independent of the session zone."""
    micros = F.unix_micros(col(ts))
    seconds = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    clock = F.format_string("%02d:%02d:%02d.%06d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60,
                            F.pmod(micros, F.lit(1_000_000)))
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def date_between(c, start=None, end=None) -> Column:
    """Inclusive date range; a missing bound is open.  On a DATE column this is
    pushed to the Parquet scan."""
    c = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (c <= F.lit(as_date(end)))
    return cond


def instant_on_dates(ts, start=None, end=None) -> Column:
    """The UTC date of instant ``ts`` lies in [start, end].

    Expressed as a half-open instant range, so the predicate reaches the
    Parquet reader as ``ts >= a AND ts < b`` instead of a per-row date cast.
    """
    c = col(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(utc_midnight(as_date(start))))
    if end is not None:
        cond = cond & (c < F.lit(utc_midnight(as_date(end) + dt.timedelta(days=1))))
    return cond


def text_before(c, sep: str) -> Column:
    """Text up to, not including, the first ``sep``; the whole text if absent."""
    return F.substring_index(col(c), sep, 1)


def text_after(c, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` does not occur."""
    return F.try_element_at(F.split(col(c), re_escape(sep), 2), F.lit(2))


def re_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def trimmed_lower(c) -> Column:
    """Surrounding white space (of any script) removed and lower-cased; '' becomes NULL."""
    out = F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(out == F.lit(""), F.lit(None).cast("string")).otherwise(out)


def week_index(day_col, as_of: dt.date) -> Column:
    """Week 4 is ``as_of`` and the six days before; weeks 3, 2, 1 the preceding
    seven-day blocks.  Other dates give NULL."""
    diff = F.datediff(F.lit(as_of), col(day_col))
    return F.when((diff >= 0) & (diff < 28), (F.lit(4) - F.floor(diff / 7)).cast("int"))
