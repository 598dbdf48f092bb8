"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve the input schema. Models are trained on the directory's labelled documents rather than on the
stage's input, because an earlier stage may have filtered out every negative example.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from counterfoil.llm.columns import row_as_struct
from counterfoil.llm.near_duplicates import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from counterfoil.llm.ngram_classifier import fit_ngram_classifier
from counterfoil.llm.packing import split_into_pieces, pack_pieces
from counterfoil.llm.pii.detection import redact, starter_model
from counterfoil.llm.quality_ranker import classify_quality, fit_ranker_to_labels
from counterfoil.llm.quality_rules import apply_quality_rules
from counterfoil.llm.tables import (
    read_corpus_table,
    read_training_labels,
    get_training_tokenization,
)
from counterfoil.sources.scratch import materialize, scratch_scope


def drop_low_ranked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality ranker accepts. Null text is scored as an empty string."""
    labels = read_training_labels(spark, sf_dir)
    ranker = fit_ranker_to_labels(read_corpus_table(spark, sf_dir, "documents"), labels)
    scored = classify_quality(
        docs.select("doc_id", "text", row_as_struct(docs)), ranker, labels
    )
    return scored.where("predicted = 1").select("row.*")


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Documents with null or empty text are dropped."""
    model = fit_ngram_classifier(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return (
        apply_quality_rules(docs.select("text", row_as_struct(docs)), model)
        .where("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest document id. Rows with a null id are dropped."""
    return deduplicate_by_group(docs, find_near_duplicate_groups(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` where the text changed. No rows are dropped."""
    redacted = redact(docs.select("text", row_as_struct(docs)), starter_model())
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(text <=> row.text, row.n_chars, length(text))")
        )
    return redacted.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, assigned sequence and offset in that sequence.

    Null or empty text yields one piece containing only the EOS id. Use `assemble_sequences` to concatenate pieces.
    """
    packed = pack_pieces(split_into_pieces(docs, get_training_tokenization()))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", drop_low_ranked),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as keep:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
