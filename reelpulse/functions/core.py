"""Scalar column functions shared by the reports.

All of them build Spark ``Column`` expressions from built-ins, so they stay
inside whole-stage code generation; none calls back into Python.

Rounding: reports round half up on the *exact* value. Floating-point rounding
(``round(1.005, 2)``) is not exact, so ratios are rounded with integer
arithmetic on ``DECIMAL(38,0)`` numerators and denominators instead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BIG = "decimal(38,0)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


# ---------------------------------------------------------------- rounding


def _int_div(n: Column, d: Column) -> Column:
    """Exact floor division of DECIMAL(38,0) values as a bigint; null when ``d`` is 0."""
    d = F.nullif(d, F.lit(0).cast(BIG))
    return ((n - F.pmod(n, d)) / d).cast("bigint")


def round_ratio(num, den, digits: int = 0) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, as a double.

    Exact for non-negative integer-valued inputs: computes
    ``(2·num·10^d + den) div (2·den)`` in DECIMAL(38,0), then shifts the
    decimal point. Null when ``den`` is 0 or either side is null.
    """
    n = _c(num).cast(BIG)
    d = _c(den).cast(BIG)
    scale = F.lit(10**digits).cast(BIG)
    q = _int_div(F.lit(2).cast(BIG) * n * scale + d, F.lit(2).cast(BIG) * d)
    return q.cast("double") / F.lit(float(10**digits))


def round_ratio_long(num, den) -> Column:
    """``num / den`` rounded half up to a whole number, as a bigint."""
    n = _c(num).cast(BIG)
    d = _c(den).cast(BIG)
    return _int_div(F.lit(2).cast(BIG) * n + d, F.lit(2).cast(BIG) * d)


def engagement_rate(likes, shares, views) -> Column:
    """``100·(likes + shares) / views`` at 2 decimals; null for zero or null views."""
    return round_ratio(F.lit(100) * (_c(likes) + _c(shares)), _c(views), 2)


# ---------------------------------------------------------------- watch time


def watch_units(completion, duration) -> Column:
    """Watch time in units of 1/10,000 second, as an exact DECIMAL(38,0).

    ``completion`` is a percentage with two decimals, so
    ``completion·100·duration`` is an integer and watch seconds are that
    value divided by 10,000. Null when either input is null.
    """
    return (_c(completion) * F.lit(100)).cast(BIG) * _c(duration).cast(BIG)


UNITS_PER_SECOND = 10_000
UNITS_PER_HOUR = 10_000 * 3600


def units_to_seconds(units) -> Column:
    """Exact unit count to seconds as a double (correctly rounded)."""
    return _c(units).cast("double") / F.lit(float(UNITS_PER_SECOND))


def watch_seconds(completion, duration) -> Column:
    """``completion · duration / 100`` exactly, as a double; null if either is null."""
    return units_to_seconds(watch_units(completion, duration))


# ---------------------------------------------------------------- user scoring


def churn_risk(last_active, as_of: dt.datetime) -> Column:
    """``high`` if never active or idle more than 30 days, ``medium`` if more than 14, else ``low``.

    Idle time is exact elapsed time, not calendar days.
    """
    la = _c(last_active)
    t30 = F.lit(as_of - dt.timedelta(days=30))
    t14 = F.lit(as_of - dt.timedelta(days=14))
    return (
        F.when(la.isNull() | (la < t30), F.lit("high"))
        .when(la < t14, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def user_segment(score, risk) -> Column:
    """First match: power_user, regular, casual, inactive, else new."""
    s, r = _c(score), _c(risk)
    return (
        F.when((s >= 61) & (r == "low"), F.lit("power_user"))
        .when(s.between(31, 60), F.lit("regular"))
        .when(s.between(1, 30), F.lit("casual"))
        .when(r == "high", F.lit("inactive"))
        .otherwise(F.lit("new"))
    )


def registration_method(oauth, email, phone) -> Column:
    """The OAuth provider as stored, else ``email``, else ``phone``, else ``unknown``."""
    return F.coalesce(
        _c(oauth),
        F.when(_c(email).isNotNull(), F.lit("email")),
        F.when(_c(phone).isNotNull(), F.lit("phone")),
        F.lit("unknown"),
    )


def days_elapsed(start, as_of: dt.datetime) -> Column:
    """Whole days from ``start`` to ``as_of``, truncated toward zero."""
    secs = F.timestamp_diff("SECOND", _c(start), F.lit(as_of))
    return (F.when(secs >= 0, F.floor(secs / 86400)).otherwise(F.ceil(secs / 86400))).cast("bigint")


# ---------------------------------------------------------------- text


def ascii_lower(column) -> Column:
    """Lower-case A–Z only; every other character is left as is."""
    return F.translate(_c(column), _UPPER, _LOWER)


def like_ascii(column, text: str) -> Column:
    """``column LIKE '%text%'`` folding A–Z case only.

    ``%`` and ``_`` in ``text`` stay wildcards; a backslash is literal. Null
    never matches (the result is null, which filters out).
    """
    folded = text.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return ascii_lower(column).like(f"%{folded}%")


def any_like_ascii(columns: list, text: str) -> Column:
    """True when ``text`` occurs (``like_ascii``) in any of ``columns``."""
    return reduce(lambda a, b: a | b, [F.coalesce(like_ascii(c, text), F.lit(False)) for c in columns])


# Unicode white space as JavaScript's ``\s`` and Unicode's White_Space property see it.
_WS = r"\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
EMAIL_PATTERN = rf"\A[^@{_WS}]+@[^@{_WS}]+\.[^@{_WS}]+\z"


def email_is_valid(column) -> Column:
    """An address shaped ``x@y.z`` with one ``@`` and no white space, checked as given."""
    return F.coalesce(_c(column).rlike(EMAIL_PATTERN), F.lit(False))


def trim_space(column) -> Column:
    """``column`` without leading and trailing white space (Unicode included), not only spaces."""
    return F.regexp_replace(_c(column), rf"\A[{_WS}]+|[{_WS}]+\z", "")


def normalize_email(column) -> Column:
    """The stored form of an address: trimmed of white space and lower-cased."""
    return F.lower(trim_space(column))


def falsy_default(column, default) -> Column:
    """``column``, or ``default`` where it is null, an empty text, zero or the boolean false (the text ``false`` is a value)."""
    c = _c(column)
    text = c.cast("string")
    falsy = text.isin("", "0") | ((F.typeof(c) == "boolean") & (text == "false"))
    return F.when(c.isNull() | falsy, _c(default)).otherwise(c)


def empty_to_null(column) -> Column:
    """Null for null or the empty string, else the value."""
    return F.nullif(_c(column), F.lit(""))


# ---------------------------------------------------------------- JSON lists


def json_value(column, opening: str, kind: str) -> Column:
    """The value of type ``kind`` that the whole text is, by the rules of JSON; null if it isn't one.

    ``opening`` is the bracket it must start with. The text is first parsed as an
    element of a list with its own hash behind it: only if it is exactly one
    value does the list have two elements and the hash as its second.
    """
    c = _c(column)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    seal = F.sha2(c, 256)
    sealed = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), seal, F.lit('"]')), "array<string>", strict)
    whole = c.rlike(rf"^\s*\{opening}") & (F.size(sealed) == 2) & (F.try_element_at(sealed, F.lit(2)) == seal)
    return F.when(whole, F.from_json(c, kind, strict))


def json_list(column) -> Column:
    """JSON array text to ``array<string>``; other text gives ``[]``; null stays null."""
    c = _c(column)
    return F.when(c.isNotNull(), F.coalesce(json_value(c, "[", "array<string>"), F.array().cast("array<string>")))


def json_text(column) -> Column:
    """``array<string>`` to JSON array text; null stays null."""
    c = _c(column)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(c))


# ---------------------------------------------------------------- ids and assets


def new_id(namespace: str, *parts) -> Column:
    """A 32-digit lowercase hex id derived from its inputs, so task retries agree."""
    cols = [F.coalesce(_c(p).cast("string"), F.lit("\u0000")) for p in parts]
    return F.md5(F.concat_ws("\u0001", F.lit(namespace), *cols))


def asset_folder(content_type) -> Column:
    """``thumbnails`` for ``image/*`` content, else ``videos``."""
    return F.when(F.coalesce(_c(content_type).startswith("image/"), F.lit(False)), F.lit("thumbnails")).otherwise(
        F.lit("videos")
    )


def asset_url(key, base_url: str) -> Column:
    """``base_url/key``, or null without a key."""
    return F.when(_c(key).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(base_url.rstrip("/") + "/"), _c(key))
    )
