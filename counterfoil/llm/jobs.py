"""Corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality) and `pages` (page_id, url, html),
each stored as `<table>.parquet`. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, size

from counterfoil.llm import bpe
from counterfoil.llm.language_id import fit_language_model, identify_language
from counterfoil.llm.near_duplicates import find_near_duplicate_groups
from counterfoil.llm.ngram_classifier import fit_ngram_classifier
from counterfoil.llm.packing import BestFitConfig, split_into_pieces, pack_pieces
from counterfoil.llm.pii.detection import detect_pii, starter_model
from counterfoil.llm.pii.patterns import PATTERN_KINDS
from counterfoil.llm.quality_ranker import classify_quality, fit_ranker_to_labels
from counterfoil.llm.quality_rules import apply_quality_rules
from counterfoil.llm.tables import (
    read_corpus_table,
    resolve_tokenizer_file,
    read_training_labels,
    get_training_tokenization,
)
from counterfoil.llm.token_files import (
    sort_by_doc_id,
    read_token_files,
    write_token_files,
)
from counterfoil.llm.training import is_held_out
from counterfoil.llm.url_filter import (
    extract_aliases,
    apply_url_rules,
    build_rule_table,
)
from counterfoil.sources.scratch import new_scratch_path

# Default URL rules. Each rule is a host followed by a path prefix.
URL_ALLOWLIST = "org/ com/fr/"
URL_BLOCKLIST = "example.org/es/ example.org/en/1 com/de/"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: str = URL_ALLOWLIST,
    block: str = URL_BLOCKLIST,
) -> DataFrame:
    """Mark each page as allowed or blocked, based on space-separated URL rules and the pages' aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = build_rule_table(spark, allow.split(), block.split())
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_aliases(pages)
    ).drop("url")


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, plus all detected spans."""
    detected = detect_pii(
        read_corpus_table(spark, data_dir, "documents"), starter_model()
    )
    detected = detected.select(
        "doc_id",
        "spans",
        F.filter("spans", lambda span: span["by_pattern"]).alias("fixed"),
    )
    counts = [
        expr(f"bigint(size(filter(fixed.kind, k -> k = '{kind}'))) AS n_{kind}")
        for kind in PATTERN_KINDS
    ]
    return detected.select(
        "doc_id",
        *counts,
        sha2(_format_spans("fixed"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as shards in a new directory and return a summary of their contents."""
    output_dir = work_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    write_token_files(
        sort_by_doc_id(docs), output_dir, get_training_tokenization(tokenizer_dir)
    )
    return read_token_files(spark, output_dir, with_ids=False)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    scored = classify_quality(docs, fit_ranker_to_labels(docs, labels), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = apply_quality_rules(
        docs, fit_ngram_classifier(docs, read_training_labels(spark, data_dir))
    )
    return evaluated.select(
        *evaluated.drop("text", "probability").columns, "probability"
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = BestFitConfig.tokens,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split documents into pieces and assign each piece a training sequence and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_pieces(
        split_into_pieces(
            docs, get_training_tokenization(tokenizer_dir), max_tokens
        ).drop("ids"),
        BestFitConfig(max_tokens),
    )


def _format_spans(spans_col: str) -> Column:
    return expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
