"""Date parsing and calendar names.

The extracts write dates month first with one- or two-digit fields
('4/8/2026' and '04/08/2026' are the same day).  Reports show weekday and
month names in full, right-padded with blanks to nine characters, and number
weekdays from Sunday = 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern for month-first date text; one-letter fields accept one or two digits.
MONTH_DAY_YEAR = "M/d/yyyy"

# Width that full day and month names are padded to ('Wednesday' and 'September').
NAME_WIDTH = 9


def parse_month_day_year(text: Column) -> Column:
    """Parse month-first date text; NULL stays NULL, bad text raises under ANSI mode."""
    return F.to_date(text, MONTH_DAY_YEAR)


def try_parse_month_day_year(text: Column) -> Column:
    """Parse month-first date text, giving NULL for text that is not a date."""
    return F.try_to_date(text, MONTH_DAY_YEAR)


def weekday_name_padded(day: Column) -> Column:
    """Full English weekday name padded with blanks to nine characters."""
    return F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ")


def month_name_padded(day: Column) -> Column:
    """Full English month name padded with blanks to nine characters."""
    return F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ")


def day_number(day: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(day) - 1).cast("int")
