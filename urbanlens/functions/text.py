"""Column expressions for parsing the text fields of collected records.

Every function takes and returns a ``Column`` built from Spark's own functions,
so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it (used by str.strip()):
# ASCII controls 0x09-0x0D and 0x1C-0x1F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# The zero-width space U+200B is not white space.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# A plain decimal: optional minus, digits, optional point and digits.
SIGNED_DECIMAL = "^-?[0-9]+(\\.[0-9]+)?$"
UNSIGNED_DECIMAL = "^[0-9]+(\\.[0-9]+)?$"

# Room count in an ad title, matched on lower-cased text: digits, optional
# hyphens or spaces, an optional Latin x or Cyrillic х, then a rooms word.
ROOMS_TITLE = "(?U)(\\d+)[-\\s]*(?:x|х)?(?:онали|комн|ком|xona)"
# Service hours H:M-H:M with optional white space around each number.
HOURS = (
    f"^[{WHITESPACE_CLASS}]*([0-9]+)[{WHITESPACE_CLASS}]*:[{WHITESPACE_CLASS}]*([0-9]+)"
    f"[{WHITESPACE_CLASS}]*-[{WHITESPACE_CLASS}]*([0-9]+)[{WHITESPACE_CLASS}]*:"
    f"[{WHITESPACE_CLASS}]*([0-9]+)[{WHITESPACE_CLASS}]*$"
)
# An amount in price text: digits in groups that spaces may part.
AMOUNT = "([0-9][0-9 \\x{A0}\\x{202F}]*)"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def plain_decimal(c: Column, signed: bool = True) -> Column:
    """Text that, stripped, is a plain decimal becomes a double; anything else null.

    One anchored match extracts the number between optional white space (one
    regex evaluation; stripping first and then testing the remainder costs
    more).
    """
    number = SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL
    pattern = f"^[{WHITESPACE_CLASS}]*({number[1:-1]})[{WHITESPACE_CLASS}]*$"
    digits = F.regexp_extract(c, pattern, 1)
    return F.when(digits != F.lit(""), digits.try_cast("double"))


def first_match(c: Column, pattern: str, group: int = 1) -> Column:
    """The given group of the first match, or null when there is none."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def rooms_from_title(title: Column) -> Column:
    """Room count read from an ad title by the title pattern, as bigint."""
    return first_match(F.lower(title), ROOMS_TITLE).try_cast("bigint")


def clock_hours(c: Column) -> Column:
    """Length of a service period ``H:M-H:M`` in hours: (h2 + m2/60) - (h1 + m1/60).

    Past midnight the result is negative; clock values are not range-checked.
    Any other shape gives null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, HOURS, i).try_cast("double")

    value = (part(3) + part(4) / 60.0) - (part(1) + part(2) / 60.0)
    return F.when(c.rlike(HOURS), value)


def currency_of(text: Column) -> Column:
    """Currency named in price text: у.е. (also spaced), then сум or сўм, then $."""
    return (
        F.when(text.contains("у.е.") | text.contains("у. е."), F.lit("у.е."))
        .when(text.contains("сум") | text.contains("сўм"), F.lit("сум"))
        .when(text.contains("$"), F.lit("$"))
    )


def amount_of(text: Column) -> Column:
    """The first amount of price text in whole units, without group spaces; null if none.

    Of a range the lower bound counts: ``400-500 $`` gives 400.
    """
    return F.nullif(F.regexp_replace(F.regexp_extract(text, AMOUNT, 1), "[^0-9]", ""), F.lit(""))


def has_price_marker(text: Column) -> Column:
    """True for text that names a currency the way ad cards and pages do."""
    return currency_of(text).isNotNull()


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` places with halves to even on the scaled value, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def nonempty(c: Column) -> Column:
    """Null for empty text, the value otherwise."""
    return F.nullif(c, F.lit(""))


# Month names as posting dates write them (Russian genitive), January to December.
MONTH_NAMES = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]
# Posting dates after stripping: day, month name and year; or day and month name only.
FULL_POSTING_DATE = "^([0-9]{1,2}) +([^ ]+) +([0-9]{4})$"
YEARLESS_POSTING_DATE = "^[0-9]{1,2} +[^ ]+$"
# Relative posting dates and the labels of the periods that are not a month.
TODAY, YESTERDAY = "сегодня", "вчера"
PERIOD_TODAY, PERIOD_YESTERDAY, PERIOD_NO_YEAR, PERIOD_UNKNOWN = (
    "today", "yesterday", "no year", "unknown",
)


def posting_date(text: Column) -> Column:
    """The date of a posting date written as day, month name and year (``5 мая 2024``).

    Null for every other form, for an unknown month name and for a day the
    month does not have.
    """
    s = strip_ws(text)
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_NAMES]),
        F.lower(F.regexp_extract(s, FULL_POSTING_DATE, 2)),
    )
    iso = F.format_string(
        "%s-%02d-%02d",
        F.regexp_extract(s, FULL_POSTING_DATE, 3),
        month.cast("int"),
        F.regexp_extract(s, FULL_POSTING_DATE, 1).cast("int"),
    )
    return F.when(s.rlike(FULL_POSTING_DATE) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def dated_posting(text: Column, day: Column) -> Column:
    """The date of a posting that was read on ``day``; null if there is none.

    ``Сегодня`` is ``day``, ``Вчера`` the day before. A date without year is the
    latest such date up to ``day``; the 29th of February can lie eight years back.
    """
    s = F.lower(strip_ws(text))
    back = F.when(s.rlike(f"^29 +{MONTH_NAMES[1]}$"), 8).otherwise(1)
    years = F.transform(F.sequence(F.year(day), F.year(day) - back, F.lit(-1)),
                        lambda y: posting_date(F.concat(s, F.lit(" "), y.cast("string"))))
    return (
        F.when(s == TODAY, day)
        .when(s == YESTERDAY, F.date_sub(day, 1))
        .when(s.rlike(YEARLESS_POSTING_DATE), F.get(F.filter(years, lambda d: d <= day), 0))
        .otherwise(posting_date(s))
    )


def posting_period(text: Column, first_day: Column) -> Column:
    """``yyyy-MM`` of a dated posting, else the label of its kind of date.

    ``first_day`` is the first day of the posting's month (null when it has
    none). Relative dates are ``today`` and ``yesterday``; a day and month
    without a year is ``no year``; anything else, missing included, ``unknown``.
    """
    s = F.lower(strip_ws(text))
    return (
        F.when(first_day.isNotNull(), F.date_format(first_day, "yyyy-MM"))
        .when(s == F.lit(TODAY), F.lit(PERIOD_TODAY))
        .when(s == F.lit(YESTERDAY), F.lit(PERIOD_YESTERDAY))
        .when(s.rlike(YEARLESS_POSTING_DATE), F.lit(PERIOD_NO_YEAR))
        .otherwise(F.lit(PERIOD_UNKNOWN))
    )
