"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no confirmed non-toxic examples.

The unlabelled data is a mixture in which a fraction ``prior`` of the texts is toxic, so the negative-class risk can be
estimated as the risk on the mixture minus ``prior`` times the risk on the positives. Overfitting drives this estimate
below zero, in which case training takes gradient steps to raise it. See Kiryo, Niu, du Plessis and Sugiyama,
"Positive-unlabeled learning with non-negative risk estimator" (2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.batches import to_list_array
from oddsmith.execution import prepare_lookup_table, materialize
from oddsmith.functions.columns import column
from oddsmith.llm.arrays import (
    to_byte_buffer,
    distinct,
    offsets_to_parent_indices,
    slice_by_bytes,
)
from oddsmith.llm.rows import make_text_udf, to_valid_utf8, with_struct_fields
from oddsmith.llm.words import WordSpans
from oddsmith.sources.filesystem import scratch_scope

# A word's prefix of this many bytes is emitted as an extra term, so that its inflections share a stem.
_STEM_BYTES = 6
# Features are term counts per this many words. It is also added to every text's length, to smooth short texts.
_WORDS_PER_UNIT = 100


@dataclass(frozen=True)
class ToxicitySpec:
    """Training configuration for the toxicity classifier.

    The classifier is fitted on the driver, using a hash-based sample of distinct texts capped at roughly
    ``max_positives`` toxic and ``max_unlabelled`` unlabelled texts. Its cues are all terms associated with toxic
    texts with a log-likelihood ratio of at least ``min_evidence``, computed over all distinct texts.

    A cue is strong if it multiplies the odds of toxicity by at least ``min_odds_ratio``. The top ``max_cues`` strong
    cues by log-likelihood ratio each get a dedicated feature, and the rest are hashed into ``strong_buckets`` more.
    Weak cues are hashed separately into ``weak_buckets`` features, because they are often common words that would
    mask a strong cue in a collision.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 40_000
    max_cues: int = 5_000
    min_evidence: float = 4.0
    min_odds_ratio: float = 3.0
    penalty: float = 1e-6
    steps: int = 400
    step_size: float = 0.1
    strong_buckets: int = 1 << 16
    weak_buckets: int = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over densities of the term hashes in ``cues``, summed by their index in ``features``."""

    cues: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1, without a shuffle. Null and empty texts score the same as texts with no cues."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(self.cues), self.features, self.weights, self.bias)
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            cues, features, weights, bias = broadcast_model.value
            rows, columns, values = _compute_term_densities(texts, cues, features)
            return [
                _sigmoid(
                    bias + np.bincount(rows, values * weights[columns], len(texts))
                )
            ]

        return with_struct_fields(
            docs, make_text_udf(score_batch, "score double")(to_valid_utf8(text))
        )


def estimate_prior(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> float:
    """Estimate the smoothed fraction of distinct texts that are toxic, from ``labels`` with an ID and 0/1 ``toxic``.

    Duplicates of a text share a total weight of 1, since each has its own chance of being labelled. Null texts and
    labels are ignored.
    """
    mean_labels = labels.groupBy(column(id_column).alias("id")).agg(
        F.avg((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    texts = docs.select(
        column(id_column).alias("id"), to_valid_utf8(text).alias("text")
    ).dropna(subset="text")
    by_text_hash = (
        texts.select("id", F.xxhash64("text").alias("lot"))
        .join(mean_labels, "id", "left")
        .groupBy("lot")
    )
    weighted_counts = by_text_hash.agg(
        F.expr("sum(toxic) / count(*) AS toxic"),
        F.expr("count(toxic) / count(*) AS labelled"),
    )
    toxic_weight, labelled_weight = (
        weighted_counts.agg(F.sum("toxic"), F.sum("labelled")).fillna(0).first()
    )
    return (toxic_weight + 1) / (labelled_weight + 2)


def fit_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    text: str = "text",
    spec: ToxicitySpec = ToxicitySpec(),
) -> ToxicityModel:
    """Fit a model on toxic texts and an unbiased corpus sample whose distinct texts are toxic at the rate ``prior``.

    Null texts are dropped and each input is deduplicated, consistent with ``estimate_prior``. If either input is
    empty, or no term distinguishes them, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    positives, unlabelled = (
        df.select(to_valid_utf8(text).alias("text")).dropna()
        for df in (positives, unlabelled)
    )
    with scratch_scope(positives.sparkSession):
        positives = materialize(positives)
        texts = positives.withColumn("toxic", F.lit(True)).union(
            unlabelled.withColumn("toxic", F.lit(False))
        )
        texts, class_counts = _deduplicate_texts(
            texts.withColumn("lot", F.xxhash64("text"))
        )
        cues, features = (
            _select_cue_terms(texts, *class_counts, prior, spec)
            if all(class_counts)
            else np.zeros((2, 0), np.int64)
        )
        if not len(cues):
            return ToxicityModel(
                cues, features, np.zeros(0), math.log(prior / (1 - prior))
            )
        sample_fraction = F.when(
            F.col("toxic"), spec.max_positives / class_counts[0]
        ).otherwise(spec.max_unlabelled / class_counts[1])
        sampled_texts = texts.where(F.col("lot") / 2.0**64 + 0.5 <= sample_fraction)
        sample = (
            _extract_features(sampled_texts, cues, features)
            .toArrow()
            .sort_by("lot")
            .sort_by("toxic")
        )
    matrix = pc.list_parent_indices(sample["columns"]), *map(
        pc.list_flatten, (sample["columns"], sample["values"])
    )
    is_positive = np.asarray(sample["toxic"], bool)
    # The sample may by chance contain more toxic texts than the prior implies, and the excess would be learned as
    # non-toxic. The non-negative risk tolerates an overestimate, so raise the prior by two standard errors.
    prior_adjustment = 2 * math.sqrt(
        prior * (1 - prior) / max(np.count_nonzero(~is_positive), 1)
    )
    num_features = features.max() + 1
    parameters = minimize_risk(
        *map(np.asarray, matrix),
        is_positive,
        num_features,
        min(prior + prior_adjustment, (1 + prior) / 2),
        spec,
    )
    return ToxicityModel(cues, features, parameters[:-1], float(parameters[-1]))


def minimize_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
    spec: ToxicitySpec,
) -> np.ndarray:
    """Minimize the non-negative logistic risk on a sparse matrix with Adam. Return the weights followed by the bias.

    Weights are clipped at zero, because a cue can only be evidence for toxicity.
    """
    # Sample weights for the positive-class risk (false negatives) and the negative-class risk (false positives).
    positive_weights = is_positive * prior / max(is_positive.sum(), 1)
    negative_weights = ~is_positive / max((~is_positive).sum(), 1) - positive_weights
    parameters, first_moment, second_moment = np.zeros((3, num_features + 1))
    parameters[-1] = math.log(prior / (1 - prior))
    for step in range(1, spec.steps + 1):
        logits = parameters[-1] + np.bincount(
            rows, values * parameters[columns], len(is_positive)
        )
        probabilities = _sigmoid(logits)
        negative_class_risk = negative_weights @ np.logaddexp(0, logits)
        logit_gradients = (
            positive_weights * (probabilities - 1) + negative_weights * probabilities
            if negative_class_risk >= 0
            else -negative_weights * probabilities
        )
        gradient = np.append(
            np.bincount(columns, values * logit_gradients[rows], num_features),
            logit_gradients.sum(),
        )
        gradient[:-1] += spec.penalty * parameters[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            spec.step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Deduplicate by ``toxic`` and the text hash ``lot``. Return the rows and their toxic and unlabelled counts.

    Duplicates are detected by hash, so only those texts need to be deduplicated and materialized.
    """
    key_columns = ["toxic", "lot"]
    key_counts = materialize(texts.groupBy(key_columns).count())
    class_counts = key_counts.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    duplicate_keys = prepare_lookup_table(
        key_counts.where("count > 1").select(key_columns)
    )
    deduplicated = materialize(
        texts.join(duplicate_keys, key_columns, "semi").distinct()
    )
    return texts.join(duplicate_keys, key_columns, "anti").unionByName(
        deduplicated
    ), tuple(class_counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and stem, and the word count of each text."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    words = WordSpans.where(
        data, offsets, (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    )
    rows = offsets_to_parent_indices(words.offsets)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = replace(
        words,
        starts=words.starts[long_words],
        ends=words.starts[long_words] + _STEM_BYTES,
    )
    return (
        np.append(rows, rows[long_words]),
        np.append(words.hashes(), ~stems.hashes()).view(np.int64),
        words.counts(),
    )


def _compute_term_densities(
    texts: pa.Array, cues: pd.Index, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-feature matrix in COO format: rows, columns and values."""
    rows, terms, word_counts = _hash_terms(texts)
    cue_indices = cues.get_indexer(terms)
    matches = np.flatnonzero(cue_indices >= 0)
    row_feature_pairs, counts = np.unique(
        rows[matches] << 32 | features[cue_indices[matches]], return_counts=True
    )
    rows = row_feature_pairs >> 32
    columns = row_feature_pairs & 0xFFFFFFFF
    return (
        rows,
        columns,
        np.minimum(counts / (word_counts[rows] / _WORDS_PER_UNIT + 1), 1),
    )


def _extract_features(
    texts: DataFrame, cues: np.ndarray, features: np.ndarray
) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(cues), features)
    )

    def vectorize_batch(text_batch: pa.Array) -> list[pa.ListArray]:
        rows, columns, densities = _compute_term_densities(
            text_batch, *broadcast_vocabulary.value
        )
        flat_arrays = columns.astype(np.int32), densities.astype(np.float32)
        return [
            to_list_array(values, np.bincount(rows, minlength=len(text_batch)))
            for values in flat_arrays
        ]

    sparse_vector = make_text_udf(
        vectorize_batch, "columns array<int>, values array<float>"
    )("text")
    return texts.withColumn("features", sparse_vector).select(
        "toxic", "lot", "features.*"
    )


def _select_cue_terms(
    texts: DataFrame,
    num_positives: int,
    num_unlabelled: int,
    prior: float,
    spec: ToxicitySpec,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in toxic versus unlabelled texts, and their feature indices."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            term_tables = []
            for row_slice in slice_by_bytes(batch["text"]):
                rows, terms, _ = _hash_terms(batch["text"][row_slice])
                codes, terms = pd.factorize(terms)
                row_term_pairs = distinct(rows << 32 | codes)
                labels = np.asarray(batch["toxic"][row_slice], np.int64)[
                    row_term_pairs >> 32
                ]
                term_tables.append(
                    pa.table(
                        {"term": terms[row_term_pairs & 0xFFFFFFFF], "toxic": labels}
                    )
                )
            by_term = pa.concat_tables(term_tables).group_by("term", use_threads=False)
            yield from by_term.aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            ).to_batches()

    counts = texts.mapInArrow(
        count_document_frequencies, "term bigint, toxic_sum bigint, toxic_count bigint"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("toxic_sum").alias("in_toxic"), F.sum("toxic_count").alias("in_all")
    )
    toxic_freq = F.col("in_toxic")
    total_freq = F.col("in_all")
    positive_fraction = num_positives / (num_positives + num_unlabelled)
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in (
            (toxic_freq, total_freq * positive_fraction),
            (total_freq - toxic_freq, total_freq * (1 - positive_fraction)),
        )
    )
    toxic_rate = toxic_freq / num_positives
    clean_rate = ((total_freq - toxic_freq) / num_unlabelled - prior * toxic_rate) / (
        1 - prior
    )
    significant_terms = counts.where(
        (toxic_rate > clean_rate) & (log_likelihood_ratio >= spec.min_evidence)
    )
    scored_terms = significant_terms.select(
        "term", toxic_rate < spec.min_odds_ratio * clean_rate, log_likelihood_ratio
    ).toArrow()
    terms, is_weak, llr_scores = map(
        np.asarray, scored_terms.columns, (np.int64, bool, float)
    )
    features = np.where(
        is_weak,
        spec.strong_buckets + terms % spec.weak_buckets,
        terms % spec.strong_buckets,
    )
    ranked_indices = np.lexsort((terms, -llr_scores))
    top_indices = ranked_indices[~is_weak[ranked_indices]][: spec.max_cues]
    features[top_indices] = np.arange(-len(top_indices), 0)
    return terms, np.unique(features, return_inverse=True)[1]
