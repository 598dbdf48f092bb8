"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from counterfoil.model import TOTAL_TYPE


def total(amount: str = "amount", where: str = "true") -> Column:
    """Return an aggregate for the exact sum of the amounts matching `where`, or zero if none match."""
    return expr(f"coalesce(sum(cast(if({where}, {amount}, NULL) AS {TOTAL_TYPE})), 0)")
