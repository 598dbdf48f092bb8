"""Load corpus job inputs from a directory of `<table>.parquet` files or folders and a directory of tokenizers."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from counterfoil.llm.tokenizing import Tokenization
from counterfoil.llm.training import is_held_out

END_OF_DOCUMENT = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` and quality `label` of the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_training_tokenization(tokenizer_dir: str | None = None) -> Tokenization:
    """Load the tokenization used for model training, which appends `END_OF_DOCUMENT` to each document's token ids."""
    return Tokenization.load(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT
    )
