"""Parse metadata from the names of downloaded files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A page-view file is named pageviews-<stamp>-user.<extension>; the stamp begins with YYYYMM.
_FILENAME_PREFIX = "pageviews-"
_FILENAME_SUFFIX_PATTERN = r"-user\.(?:bz2|csv)"
_YEAR_MONTH_PATTERN = r"(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])"
_YEAR_POS = len(_FILENAME_PREFIX) + 1
_MONTH_POS = _YEAR_POS + 4


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_monthly_filename(column: str) -> Column:
    """Check whether a column holds a page-view filename whose stamp starts with a valid YYYYMM."""
    return F.col(column).rlike(
        rf"\A{_FILENAME_PREFIX}{_YEAR_MONTH_PATTERN}[0-9]*{_FILENAME_SUFFIX_PATTERN}\z"
    )


def extract_date_stamp(file_name: Column) -> Column:
    """Extract the date stamp from a page-view filename, or null for any other filename."""
    digits = F.regexp_extract(
        file_name, rf"\A{_FILENAME_PREFIX}([0-9]+){_FILENAME_SUFFIX_PATTERN}\z", 1
    )
    return F.nullif(digits, F.lit(""))


def month_start(date_stamp: Column) -> Column:
    """Parse a date stamp's YYYYMM prefix as the first day of that month, or null if invalid."""
    year = F.substring(date_stamp, 1, 4).try_cast("int")
    month = F.substring(date_stamp, 5, 2).try_cast("int")
    is_valid_month = (F.length(date_stamp) >= 6) & (year > 0) & month.between(1, 12)
    return F.when(is_valid_month, F.make_date(year, month, F.lit(1)))


def month_from_filename(column: str) -> Column:
    """Extract the month by position, not regex. The filename must pass ``is_monthly_filename``."""
    year = f"try_cast(substr({column}, {_YEAR_POS}, 4) AS INT)"
    month = f"try_cast(substr({column}, {_MONTH_POS}, 2) AS INT)"
    return F.expr(f"add_months(DATE '2000-01-01', 12 * ({year} - 2000) + {month} - 1)")


def canonical_key(path: Column) -> Column:
    """Strip the date (the second part) from a dump filename, so a new dump replaces the old one.

    Return null for names with fewer than three hyphen-separated parts, which are not dump files.
    """
    parts = F.split(base_name(path), "-", 3)
    return F.concat(F.get(parts, 0), F.lit("-"), F.get(parts, 2))
