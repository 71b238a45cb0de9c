"""Text, date and money expressions used by the cleaning jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (tabs, newlines, no-break spaces).
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A run of letters or a run of anything else.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"
# Leading decimal number after leading white space, as a lenient numeric reading of text.
LEADING_NUMBER = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"

CENTS = "decimal(18,2)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space at both ends, as Python's ``str.strip`` does."""
    return F.regexp_replace(col_of(c), EDGE_SPACE, "")


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``o'brien`` gives ``O'Brien`` and ``mary-jane`` gives ``Mary-Jane``; other
    characters are unchanged and null stays null.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(LETTER_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.array_join(fixed, "")


def lower_text(c, strip: bool = False) -> Column:
    value = strip_ws(c) if strip else col_of(c)
    return F.lower(value)


def zero_pad(c, width: int) -> Column:
    """Left-pad the text form with zeros to ``width``, after a minus sign; longer values are kept whole."""
    text = col_of(c).cast("string")
    return (F.when(F.length(text) >= width, text)
            .when(text.startswith("-"), F.concat(F.lit("-"), F.lpad(F.substring(text, 2, width), width - 1, "0")))
            .otherwise(F.lpad(text, width, "0")))


def format_phone(c, space: bool = False) -> Column:
    """Digits padded to at least ten, written ``(AAA)BBB-rest``; ``space`` adds one after the bracket."""
    digits = zero_pad(c, 10)
    return F.concat(F.lit("("), F.substring(digits, 1, 3), F.lit(") " if space else ")"),
                    F.substring(digits, 4, 3), F.lit("-"), F.substring(digits, 7, 1 << 30))


def street_address(apt, street) -> Column:
    """``apt, street``; a null part is dropped with its comma, null when both are null."""
    a, s = col_of(apt), col_of(street)
    return F.when(a.isNull() & s.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(", ", a, s))


def full_name(first, last) -> Column:
    """First and last name joined by one space; null if either is null."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def day_key(year, month, day) -> Column:
    """``YYYYMMDD`` from the parts, padded but never truncated, with no calendar check."""
    return F.concat(zero_pad(year, 4), zero_pad(month, 2), zero_pad(day, 2))


def month_key(timeid) -> Column:
    """The ``YYYYMM`` prefix of a day key."""
    return F.substring(col_of(timeid), 1, 6)


def parse_instant(c) -> Column:
    """Parse ISO-8601 text with a UTC offset (``T`` or space separated) to a timestamp; bad text gives null."""
    return col_of(c).try_cast("timestamp")


def real_date(year, month, day) -> Column:
    """The calendar date of the parts, null when they do not form one (April 31, month 13)."""
    text = F.format_string("%04d-%02d-%02d", col_of(year), col_of(month), col_of(day))
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when((F.year(parsed) == col_of(year)) & (F.month(parsed) == col_of(month))
                  & (F.dayofmonth(parsed) == col_of(day)), parsed)


def cents(c) -> Column:
    """A dollar amount as an exact decimal with two places."""
    return col_of(c).cast(CENTS)


def sum_cents(c) -> Column:
    """Exact sum of dollar amounts in cents; nulls ignored, null when all are null."""
    return F.sum(cents(c)).cast(CENTS)


def format_money(c) -> Column:
    """A dollar sign then the amount with two decimals and no grouping: ``$1234.50``, ``$-3.20``."""
    return F.concat(F.lit("$"), cents(c).cast("string"))


def lenient_number(c) -> Column:
    """The leading decimal number of the text after leading white space, else 0; null stays null."""
    value = col_of(c)
    number = F.regexp_extract(value, LEADING_NUMBER, 1).try_cast("double")
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(number, F.lit(0.0)))


def recode(c, mapping: dict, default=None) -> Column:
    """Map exact values to replacements, with a fallback for anything else."""
    value = col_of(c)
    expr = None
    for key, out in mapping.items():
        expr = (F.when(value == F.lit(key), F.lit(out)) if expr is None
                else expr.when(value == F.lit(key), F.lit(out)))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def format_line(template: str, *cols) -> Column:
    """Render columns into a line of text with a ``printf`` template."""
    return F.format_string(template, *[col_of(c) for c in cols])
