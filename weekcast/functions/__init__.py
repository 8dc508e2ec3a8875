"""Column expressions: built-in Spark functions composed for this domain.

Every function here returns a ``Column`` and stays inside whole-stage code
generation; none of them calls Python per row.
"""

from weekcast.functions.dates import (
    date_parts,
    iso_week,
    utc_date,
    week_end,
    week_end_compat,
)
from weekcast.functions.parsing import parse_order_date, parse_quantity, product_id
from weekcast.functions.stats import clipped_stats_aggs, msle_terms

__all__ = [
    "clipped_stats_aggs",
    "date_parts",
    "iso_week",
    "msle_terms",
    "parse_order_date",
    "parse_quantity",
    "product_id",
    "utc_date",
    "week_end",
    "week_end_compat",
]
