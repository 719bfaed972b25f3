"""Column expressions.  All run inside Spark's generated code; none needs a Python UDF."""

from portada.functions.keys import (
    parse_raw_key, partition_columns, raw_key, snapshot_date, utc_date,
)
from portada.functions.text import (
    UNCATEGORISED, absolute_link, clean_text, decode_page, default_category, probability_string,
)

__all__ = [
    "UNCATEGORISED", "absolute_link", "clean_text", "decode_page", "default_category",
    "parse_raw_key", "partition_columns", "probability_string", "raw_key", "snapshot_date",
    "utc_date",
]
