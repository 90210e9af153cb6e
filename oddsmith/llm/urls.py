"""URL filtering with explicit rules, falling back to a naive Bayes classifier over host and path tokens.

Host names often lack delimiters (``bestonlinecasino``), so they are first segmented with a unigram Viterbi search.
"""

import math
import re
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import prepare_lookup_table, materialize
from oddsmith.functions.columns import column, string_array_literal
from oddsmith.llm.rows import PreservedColumns, make_text_udf, to_valid_utf8
from oddsmith.sources.filesystem import scratch_scope

# Words common in the names of gambling, adult, pharmacy, advertising and malware sites.
UNWANTED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "gambling",
    "jackpot",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
    "malware",
    "phishing",
    "warez",
)
_NUM_BUCKETS = 1 << 18
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_WORD_LENGTH = 24
# Per-letter cost of an out-of-vocabulary word, added to the cost of the rarest known word.
_UNKNOWN_LETTER_COST = math.log(26)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``; both empty if null or without ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_lexicon(
    docs: DataFrame,
    text_col: str = "text",
    required: Sequence[str] = (),
    urls: DataFrame | None = None,
    url: str = "url",
) -> dict[str, float]:
    """Return the negative log probability of each a-z word in the corpus.

    Counts of ``required`` words are raised to at least the mean word count. If ``urls`` is given, only the words
    needed to segment those URLs are collected, which yields the same segmentation as the full lexicon.
    """
    words = docs.select(
        F.explode(
            F.regexp_extract_all(to_valid_utf8(text_col), F.lit(r"\p{L}+"), 0)
        ).alias("word")
    )
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    vocab = word_counts.where(F.col("word").rlike(f"^[a-z]{{1,{_MAX_WORD_LENGTH}}}$"))
    with scratch_scope(docs.sparkSession):
        vocab = materialize(vocab)
        total, mean_count, rarest = vocab.agg(
            F.sum("count"), F.avg("count"), F.min(F.struct("count", "word"))
        ).first()
        if urls is not None and rarest:
            # Keep the rarest word because it determines the out-of-vocabulary cost.
            required_vocab = vocab.where(F.col("word").isin(rarest["word"], *required))
            vocab = vocab.join(
                prepare_lookup_table(_extract_candidate_words(urls, url)),
                "word",
                "semi",
            ).union(required_vocab)
        vocab_table = vocab.toArrow()
    counts = dict(
        zip(vocab_table["word"].to_pylist(), vocab_table["count"].to_pylist())
    )
    boosted_counts = {
        word: max(counts.get(word, 0), mean_count or 1) for word in required
    }
    total = (total or 0) + sum(
        count - counts.get(word, 0) for word, count in boosted_counts.items()
    )
    return {
        word: math.log(total / count)
        for word, count in (counts | boosted_counts).items()
    }


def _extract_candidate_words(urls: DataFrame, url: str) -> DataFrame:
    """Return the distinct a-z substrings of hosts and paths, up to the maximum word length."""
    url_text = F.lower(F.concat_ws(" ", *extract_host_and_path(to_valid_utf8(url))))
    runs = urls.select(
        F.explode(F.regexp_extract_all(url_text, F.lit("[a-z]+"), 0)).alias("run")
    ).distinct()
    windows = F.regexp_extract_all(
        "run", F.lit(f"(?=([a-z]{{1,{_MAX_WORD_LENGTH}}}))"), 1
    )
    windows_df = runs.select(F.explode(windows).alias("tail"))
    return windows_df.selectExpr(
        "explode(transform(sequence(1, length(tail)), n -> left(tail, n))) AS word"
    ).distinct()


class Segmenter:
    """Segments text into its most likely words under a lexicon. Out-of-vocabulary spans remain single tokens."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._lexicon = lexicon
        self._unknown_cost = max(lexicon.values(), default=0) + 1
        self._known: dict[str, list[str]] = {}

    def words(self, text: str) -> list[str]:
        """Segment each run of letters in ``text`` into lowercase words."""
        runs = re.findall(r"[^\W\d_]+", text.lower())
        self._known |= {
            run: self._viterbi(run) for run in runs if run not in self._known
        }
        return [word for run in runs for word in self._known[run]]

    def _viterbi(self, letters: str) -> list[str]:
        # ``best`` holds (cost, last word start) per prefix; ``unknown`` is the best path ending in an unknown word.
        best, unknown = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(letters) + 1):
            cost, start = min(unknown, (best[-1][0] + self._unknown_cost, end - 1))
            unknown = cost + _UNKNOWN_LETTER_COST, start
            starts = range(max(0, end - _MAX_WORD_LENGTH), end)
            candidates = (
                (best[i][0] + self._lexicon.get(letters[i:end], math.inf), i)
                for i in starts
            )
            best.append(min(unknown, *candidates))
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def host_has_word(
    spark: SparkSession, url: str, lexicon: Mapping[str, float], words: Sequence[str]
) -> Column:
    """Return whether the segmented host contains any of ``words``. Used to label examples without a blocklist."""
    lexicon_bc = spark.sparkContext.broadcast(dict(lexicon))

    def segment(hosts: pa.Array) -> list[list[list[str]]]:
        return [list(map(Segmenter(lexicon_bc.value).words, hosts.to_pylist()))]

    host, _ = extract_host_and_path(to_valid_utf8(url))
    return F.arrays_overlap(
        make_text_udf(segment, "words array<string>")(host)["words"],
        string_array_literal(words),
    )


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes URL classifier: prior log odds of blocking plus a weight per hashed host or path token bucket."""

    lexicon: Mapping[str, float]
    prior: float
    weights: np.ndarray

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), url: str = "url"
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns without a shuffle.

        The longest matching rule sets the verdict, with ties going to the first listed. If none matches, ``rule`` is
        null and the verdict is ``block`` if the predicted probability ``block_score`` exceeds 0.5, else ``allow``.
        Null or malformed URLs have no tokens, so they are scored by the prior alone.
        """
        model_bc = pages.sparkSession.sparkContext.broadcast(
            (dict(self.lexicon), self.weights)
        )
        prior = self.prior

        def score(paths: pa.Array, hosts: pa.Array) -> list[np.ndarray]:
            lexicon, weights = model_bc.value
            row_indices, buckets = _token_buckets(hosts, paths, lexicon)
            return [
                0.5
                + 0.5
                * np.tanh(
                    (prior + np.bincount(row_indices, weights[buckets], len(hosts))) / 2
                )
            ]

        preserved = PreservedColumns(
            pages,
            **dict(zip(["host", "path"], extract_host_and_path(to_valid_utf8(url)))),
        )
        host, path = F.col("host"), F.col("path")
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

        def select_first_match(values: Iterable[str], default: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(rule.fits(host, path), value)
                    for rule, value in zip(sorted_rules, values)
                ),
                default,
            )

        scored_df = preserved.rows.withColumn(
            "score", make_text_udf(score, "score double")(path, host)["score"]
        )
        output_columns = {
            "host": host,
            "path": path,
            "rule": select_first_match(
                (rule.name for rule in sorted_rules), F.lit(None).cast("string")
            ),
            "verdict": select_first_match(
                (rule.verdict for rule in sorted_rules),
                F.expr("IF(score > 0.5, 'block', 'allow')"),
            ),
            "block_score": F.col("score"),
        }
        return preserved.restore(scored_df, output_columns)


def fit_url_model(
    examples: DataFrame,
    lexicon: Mapping[str, float],
    url: str = "url",
    blocked: str | Column = "blocked",
    smoothing: float = 0.1,
) -> UrlModel:
    """Fit multinomial naive Bayes on rows with non-null ``blocked``. With no such rows, the model allows all URLs."""
    lexicon_bc = examples.sparkSession.sparkContext.broadcast(dict(lexicon))
    labeled_df = examples.select(
        *extract_host_and_path(to_valid_utf8(url)),
        column(blocked).cast("boolean").cast("int"),
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's tokens by class and bucket. The extra last bucket holds the URL count."""
        totals = np.zeros((2, _NUM_BUCKETS + 1), np.int64)
        for batch in batches:
            row_indices, buckets = _token_buckets(
                batch["host"], batch["path"], lexicon_bc.value
            )
            np.add.at(totals, (batch["label"].to_numpy()[row_indices], buckets), 1)
            totals[:, -1] += np.bincount(batch["label"].to_numpy(), minlength=2)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": totals.ravel()[nonzero_indices]}
        )

    partial_counts = (
        labeled_df.toDF("host", "path", "label")
        .dropna()
        .mapInArrow(count_tokens, "cell bigint, n bigint")
    )
    merged_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((2, _NUM_BUCKETS + 1))
    totals.ravel()[merged_counts["cell"].to_numpy()] = merged_counts["n"].to_numpy()
    seen_buckets = np.flatnonzero(totals[:, :-1].any(axis=0))
    weights = np.zeros(_NUM_BUCKETS)
    counts, (num_allowed, num_blocked) = (
        totals[:, seen_buckets] + smoothing,
        totals[:, -1] + 1,
    )
    if totals[:, -1].all():
        log_prob_allowed, log_prob_blocked = np.log(
            counts / counts.sum(axis=1, keepdims=True)
        )
        weights[seen_buckets] = log_prob_blocked - log_prob_allowed
    return UrlModel(lexicon, math.log(num_blocked / num_allowed), weights)


def _token_buckets(
    hosts: pa.Array, paths: pa.Array, lexicon: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each token. Host and path tokens are hashed with different prefixes."""
    segmenter = Segmenter(lexicon)
    tokens = [
        (row_index, zlib.crc32(f"{prefix} {word}".encode()) % _NUM_BUCKETS)
        for prefix, texts in (("host", hosts), ("path", paths))
        for row_index, text in enumerate(texts.to_pylist())
        for word in segmenter.words(text)
    ]
    row_indices, buckets = np.array(tokens, np.int64).reshape(-1, 2).T
    return row_indices, buckets
