"""Text flags of the order extract."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased texts that mean "paid"; every other text, 'yes' and NULL included, is unpaid.
TRUE_TEXTS = ("true", "t", "1")


def paid_flag(text: Column) -> Column:
    """Boolean paid flag from its extract text."""
    return F.coalesce(F.lower(text).isin(*TRUE_TEXTS), F.lit(False))
