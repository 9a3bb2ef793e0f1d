"""Order status codes and category groups used by the warehouse."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five known order status codes with their group and whether they are final,
# in key order (status_key 1 to 5).
STATUS_CODES = (
    ("Not sent", "Active", False),
    ("Processing", "Active", False),
    ("Shipped", "Active", False),
    ("Delivered", "Completed", True),
    ("Cancelled", "Cancelled", True),
)

# Category group rules in the order they are tried: a category belongs to the
# first group one of whose words occurs in its name, ignoring letter case.
CATEGORY_GROUP_RULES = (
    ("Fashion", ("cloth", "fashion", "men", "women")),
    ("Technology", ("electro", "tech", "mobile", "laptop")),
    ("Media", ("book", "fiction", "non-fiction")),
    ("Home", ("home", "kitchen", "furniture")),
    ("Entertainment", ("toy", "game", "action")),
)
OTHER_GROUP = "Other"


def status_rows() -> list[tuple[int, str, str, bool]]:
    """(status_key, status_code, status_group, is_final) for the five codes."""
    return [(i + 1, code, group, final) for i, (code, group, final) in enumerate(STATUS_CODES)]


def category_group(name: Column) -> Column:
    """Group of a category name by the ordered keyword rules.

    A plain case-insensitive substring test: accented letters never match
    their unaccented forms.
    """
    lowered = F.lower(name)
    expr = None
    for group, words in CATEGORY_GROUP_RULES:
        hit = F.lit(False)
        for word in words:
            hit = hit | (F.instr(lowered, word) > 0)
        expr = F.when(hit, F.lit(group)) if expr is None else expr.when(hit, F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))
