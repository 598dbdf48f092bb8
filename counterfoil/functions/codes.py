"""Mapping between fixed sets of codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, expr, lit, try_element_at


def map_codes(code: str, mapping: Mapping) -> Column:
    """Look up a code in a small static mapping, returning null if it is not found."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), expr(code)) if entries else lit(None)
