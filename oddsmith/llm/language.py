"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import collect_at_most
from oddsmith.llm.arrays import to_code_points, slice_by_bytes
from oddsmith.llm.rows import make_text_udf, to_valid_utf8, with_struct_fields

UNDETERMINED = "und"
# Limit on languages * buckets, because the model is collected to the driver and broadcast.
MAX_WEIGHTS = 1 << 25
_SEED = np.uint32(0x811C9DC5)
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased n-grams of 1 to ``orders`` characters into 2 ** ``bits`` buckets."""

    orders: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket ids of all n-grams and the start offset of each text.

        Texts are padded with a space on both sides. N-grams that run past the end map to the extra bucket ``buckets``.
        """
        space = pa.scalar(" ", texts.type)
        separator = pa.scalar("", texts.type)
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(texts.fill_null("")), space, separator
        )
        code_points, offsets = to_code_points(padded)
        bucket_ids = np.empty((len(code_points), self.orders), np.intp)
        hashes = np.full(len(code_points) + 1, _SEED)
        for order in range(self.orders):
            hashes = (hashes[:-1] ^ code_points[order:]) * _MULTIPLIER
            bucket_ids[: len(hashes), order] = hashes >> (32 - self.bits)
            hashes ^= hashes >> 15
        for remaining in range(1, self.orders):
            bucket_ids[
                np.maximum(offsets[1:] - remaining, offsets[:-1]), remaining:
            ] = self.buckets
        return bucket_ids.ravel(), offsets[:-1] * self.orders


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes classifier. ``log_probabilities`` has one row per language (sorted) and one column per bucket."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

        Ties are broken by language sort order. Null texts and texts without letters get ``und`` with a score
        of 0, as do all texts if the model has no languages.
        """
        hasher = self.grams
        log_priors = self.log_priors
        labels = np.array([*self.languages, UNDETERMINED], object)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if not len(log_priors):
                return labels.repeat(len(texts)), np.zeros(len(texts))
            buckets, starts = hasher.sparse_rows(texts)
            scores = (
                np.stack(
                    [
                        np.add.reduceat(row.take(buckets), starts)
                        for row in broadcast_weights.value
                    ],
                    1,
                )
                + log_priors
            )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            return (
                labels[np.where(has_letter, scores.argmax(axis=1), -1)],
                posterior * has_letter,
            )

        return with_struct_fields(
            docs,
            make_text_udf(predict_batch, "lang_pred string, score double", 1 << 16)(
                to_valid_utf8(text)
            ),
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on n-gram counts from rows with a non-null text and language. Rows are not deduplicated."""
    labelled = docs.select(
        to_valid_utf8(text).alias("text"), to_valid_utf8(language).alias("language")
    ).dropna()
    language_rows = collect_at_most(
        labelled.select("language").distinct(), MAX_WEIGHTS >> hasher.bits, "languages"
    )
    languages = sorted(row.language for row in language_rows)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count n-grams per language in one partition. The extra bucket holds the document count."""
        totals = np.zeros((len(languages), hasher.buckets + 1), np.int64)
        for batch in batches:
            for label in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], label))
                label_index = languages.index(label.as_py())
                totals[label_index, -1] += len(texts)
                for rows in slice_by_bytes(texts):
                    buckets, _ = hasher.sparse_rows(texts[rows])
                    totals[label_index, :-1] += np.bincount(
                        buckets, minlength=hasher.buckets + 1
                    )[:-1]
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "n": totals.ravel()[cells]}
        )

    cell_counts = (
        labelled.mapInArrow(count_ngrams, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros((len(languages), hasher.buckets + 1))
    totals.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    doc_counts = totals[:, -1]
    ngram_counts = totals[:, :-1]
    seen = ngram_counts.any(axis=0)
    # Buckets unseen in training carry no information, so they get a weight of 0 for every language.
    log_probabilities = seen * np.log(
        (ngram_counts + smoothing)
        / (ngram_counts.sum(1, keepdims=True) + smoothing * seen.sum())
    )
    log_priors = np.log(doc_counts / max(doc_counts.sum(), 1))
    return LanguageModel(
        hasher, languages, log_priors, np.pad(log_probabilities, [(0, 0), (0, 1)])
    )
