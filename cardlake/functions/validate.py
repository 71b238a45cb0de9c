"""Field-format rules: anchored pattern checks for rows and for job parameters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import col_of

# Formats the jobs accept (full match after stripping white space).
ZIP5 = r"[0-9]{5}"
MONTH2 = r"0[1-9]|1[0-2]"
YEAR4 = r"[0-9]{4}"
SSN9 = r"[0-9]{9}"
DAY_KEY8 = r"[0-9]{8}"


def full_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no partial or multi-line matches)."""
    return col_of(c).rlike(rf"\A(?:{pattern})\z")


def failed_rules(*rules: tuple[str, Column]) -> Column:
    """The names of the rules whose failure condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules]))


def check_param(value, pattern: str, name: str) -> str:
    """Strip a job parameter and require a full match; raise ``ValueError`` otherwise."""
    text = str(value).strip()
    if not re.fullmatch(pattern, text, flags=re.ASCII):
        raise ValueError(f"invalid {name}: {value!r}")
    return text
