"""Queries that run each operator on a full table in a data directory, using production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import prepare_lookup_table
from oddsmith.llm import pieces, urls
from oddsmith.llm.decontamination import find_contamination
from oddsmith.llm.embeddings import find_near_duplicate_vectors
from oddsmith.llm.language import fit_language_model
from oddsmith.llm.lines import remove_repeated_lines
from oddsmith.llm.minhash import MinHashSpec, find_near_duplicates
from oddsmith.llm.substrings import remove_repeated_passages
from oddsmith.llm.suffix_arrays import remove_repeated_bytes
from oddsmith.llm.toxicity import estimate_prior, fit_toxicity_model
from oddsmith.sources.tables import read_table

URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
_TOTAL_SPAN_LENGTH_SQL = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that have the same label and a cosine similarity of at least 0.98."""
    clustered = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir, "documents"),
        load_tokenizer_model(spark, model_path),
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the documents.

    The training labels supply the positive (toxic) examples and the class prior. No document is used as a labeled
    negative.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    prior = estimate_prior(docs.where(~held_out), labels)
    positives = docs.join(
        prepare_lookup_table(labels.where("toxic = 1").select("doc_id")),
        "doc_id",
        "semi",
    )
    scored = fit_toxicity_model(positives, docs.where(~held_out), prior).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.7) AS predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing up to one edit per ten characters."""
    checked = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return checked.select(
        "doc_id", "contaminated", "n_passages", "min_edits", "item_ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The lexicon is built from the page text. For training, URLs whose host contains an unwanted word are labeled as
    blocked, and all others as allowed.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    lexicon = urls.fit_lexicon(page_texts, required=urls.UNWANTED_WORDS, urls=pages)
    model = urls.fit_url_model(
        pages,
        lexicon,
        blocked=urls.host_has_word(spark, "url", lexicon, urls.UNWANTED_WORDS),
    )
    return model.judge(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), max_edits=1
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and summarize the result for each document."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        f"{_TOTAL_SPAN_LENGTH_SQL} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    clustered = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashSpec(threshold=0.85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occurred earlier, and summarize the result for each document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", F.expr(f"{_TOTAL_SPAN_LENGTH_SQL} AS n_removed"), digest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, declared=False)


def load_tokenizer_model(
    spark: SparkSession, path: str | None = None
) -> pieces.SentencePieceModel:
    """Load the model at ``path``, defaulting to the 32,000-piece model in the local ``TOKENIZER_DIR`` directory."""
    return pieces.load_model(
        spark, path or f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
