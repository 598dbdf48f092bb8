"""Jobs that parse and profile the JSON responses stored with idempotency keys."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import responses
from counterfoil.sources.extract import read_table


def extract_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from responses with varying schemas, keeping the raw response alongside them."""
    return responses.extract_fields(read_table(spark, data_dir, "idempotency_keys"))


def response_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the responses, reporting their types and frequencies."""
    return responses.profile_json_schema(
        read_table(spark, data_dir, "idempotency_keys")
    )
