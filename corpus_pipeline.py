"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Every stage except
the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import materialize_with_cleanup
from oddsmith.llm import pieces
from oddsmith.llm.decontamination import find_contamination
from oddsmith.llm.language import UNDETERMINED, fit_language_model
from oddsmith.llm.lines import remove_repeated_lines
from oddsmith.llm.minhash import MinHashSpec, find_near_duplicates
from oddsmith.llm.queries import read_corpus_table, load_tokenizer_model
from oddsmith.llm.rows import PreservedColumns

MIN_LANGUAGE_SCORE = 0.65
# Each text batch has several off-heap copies, and their buffers stay allocated. Spark's default is 64 MB.
ARROW_BATCH_BYTES = "16m"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no confidently identified language.

    The model is trained on the ``lang`` column. Documents with a null ``lang`` are classified like any other, but
    no language can be identified if every label is null. As the first stage, this also sets the session's Arrow
    batch size, which does not affect results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    preserved = _preserve_columns(docs, "text")
    predictions_df = fit_language_model(docs).predict(preserved.rows)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return preserved.restore(predictions_df.where(is_identified), {})


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and update ``n_chars``.

    Documents that become blank are dropped. Texts that were already null or blank pass through unchanged.
    """
    preserved = _preserve_columns(docs, "doc_id", "text", "n_chars")
    deduplicated_df = remove_repeated_lines(preserved.rows, max_edits=1)
    is_unchanged = F.col("n_removed") == 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
    }
    return preserved.restore(
        deduplicated_df.where(is_unchanged | F.col("text").rlike(r"\S")), updates
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity >= 0.8) and all texts without words."""
    preserved = _preserve_columns(docs, "doc_id", "text")
    return preserved.restore(
        find_near_duplicates(preserved.rows, MinHashSpec(threshold=0.8)).where("kept"),
        {},
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    preserved = _preserve_columns(docs, "text")
    flagged_df = find_contamination(
        preserved.rows, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return preserved.restore(flagged_df.where("NOT contaminated"), {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs per ``doc_id`` and whether they decode to the original text. Null text yields null IDs."""
    return pieces.encode(docs, load_tokenizer_model(spark)).select(
        "doc_id", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, lambda: stage(spark, docs, sf_dir))
    return docs


def _preserve_columns(docs: DataFrame, *input_cols: str) -> PreservedColumns:
    """Preserve the original columns so that operator outputs with the same names do not overwrite them."""
    return PreservedColumns(docs, **{name: F.col(name) for name in input_cols})
