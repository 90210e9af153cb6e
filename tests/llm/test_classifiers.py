import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from oddsmith.execution import create_local_dataframe
from oddsmith.llm import urls
from oddsmith.llm.language import fit_language_model
from oddsmith.llm.queries import URL_RULES
from oddsmith.llm.toxicity import (
    ToxicitySpec,
    estimate_prior,
    fit_toxicity_model,
    minimize_risk,
)
from tests.llm.support import collect_by_id, make_documents, make_random_text


def make_labelled_texts(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


def test_language_scores_match_reference_naive_bayes(spark):
    examples = [("abab ab", "xx"), ("abab ab", "xx"), ("Bébé ba", "yy")]

    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        ]

    counts = {
        label: Counter(
            g for text, lang in examples if lang == label for g in extract_ngrams(text)
        )
        for label in ("xx", "yy")
    }
    vocabulary = counts["xx"] + counts["yy"]

    def compute_joint_likelihood(text, label, prior):
        total = counts[label].total() + 0.1 * len(vocabulary)
        return prior * math.prod(
            (counts[label][ngram] + 0.1) / total
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )

    texts = ["b", "BÉ", "q", "a b"]
    model = fit_language_model(
        make_labelled_texts(spark, [*examples, (None, "zz"), ("ccc", None)])
    )
    for text, (label, score) in zip(
        texts,
        collect_by_id(
            model.predict(make_documents(spark, texts)), "lang_pred", "score"
        ),
    ):
        likelihoods = {
            "xx": compute_joint_likelihood(text, "xx", 2),
            "yy": compute_joint_likelihood(text, "yy", 1),
        }
        assert label == max(
            likelihoods, key=likelihoods.get
        ) and score == pytest.approx(likelihoods[label] / sum(likelihoods.values()))


def test_language_prediction_handles_edge_cases_ties_and_empty_model(spark):
    model = fit_language_model(
        make_labelled_texts(
            spark, [("aaa", "second"), ("aaa", "first"), ("bbb", "third")]
        )
    )
    texts = [None, "", "12 + 3!", "aaa", "aaa " * 1000 + "bbb " * 100_000]
    assert collect_by_id(model.predict(make_documents(spark, texts)), "lang_pred") == [
        "und",
        "und",
        "und",
        "first",
        "third",
    ]
    untrained_predictions_df = fit_language_model(
        make_labelled_texts(spark, [])
    ).predict(make_documents(spark, texts))
    assert (
        collect_by_id(untrained_predictions_df, "lang_pred", "score")
        == [("und", 0.0)] * 5
    )


def test_toxicity_model_learns_from_positive_and_unlabelled_data(spark):
    rng = random.Random(9)
    # The insults are synthetic.
    vocabulary = make_random_text(rng, 400).split()
    insults = ["zorblat", "quuxwit", "Snarvy", "twyzzle"]

    def make_text(is_toxic):
        words = rng.choices(vocabulary, k=rng.randint(10, 150)) + rng.choices(
            insults, k=3 * is_toxic
        )
        return " ".join(rng.sample(words, len(words))) + "."

    positives_df = make_documents(spark, [None, *(make_text(True) for _ in range(80))])
    unlabelled_df = make_documents(
        spark, [None, *(make_text(n % 5 == 0) for n in range(800))]
    )
    model = fit_toxicity_model(
        positives_df, unlabelled_df, prior=0.2, spec=ToxicitySpec(max_unlabelled=600)
    )
    labels = [n % 2 == 0 for n in range(200)]
    scores = collect_by_id(
        model.score(make_documents(spark, [*map(make_text, labels), None, ""])), "score"
    )
    assert (
        np.mean([(score >= 0.7) == is_toxic for score, is_toxic in zip(scores, labels)])
        >= 0.97
    )
    assert scores[-1] == scores[-2] < 0.2
    untrained_model = fit_toxicity_model(
        positives_df.limit(0), unlabelled_df, prior=0.2
    )
    assert collect_by_id(
        untrained_model.score(make_documents(spark, ["zorblat"])), "score"
    ) == [pytest.approx(0.2)]


def make_synthetic_texts(rng, count, *extra_words):
    """Generate distinct texts from a small fixed vocabulary, appending ``extra_words`` to each."""
    vocabulary = make_random_text(random.Random(0), 200).split()
    return [
        " ".join([*rng.choices(vocabulary, k=30), *extra_words]) for _ in range(count)
    ]


def test_cues_beyond_max_cues_contribute_to_score(spark):
    rng = random.Random(12)
    # The insults are synthetic.
    insults = {"zorb": 80, "quux": 40, "twyz": 20}
    positives, unlabelled_positives = (
        [
            text
            for word, n in insults.items()
            for text in make_synthetic_texts(rng, n, word)
        ]
        for _ in "ab"
    )
    unlabelled_df = make_documents(
        spark, unlabelled_positives + make_synthetic_texts(rng, 560)
    )
    model = fit_toxicity_model(
        make_documents(spark, positives),
        unlabelled_df,
        prior=0.2,
        spec=ToxicitySpec(max_cues=1),
    )
    *toxic_scores, clean_score = collect_by_id(
        model.score(make_documents(spark, [*insults, *make_synthetic_texts(rng, 1)])),
        "score",
    )
    assert min(toxic_scores) >= 0.7 and clean_score < 0.2


def test_weak_cue_increases_score(spark):
    rng = random.Random(13)
    # The synthetic insult appears in 80% of the toxic texts and 40% of the clean texts.
    positives_df = make_documents(
        spark, make_synthetic_texts(rng, 240, "zorb") + make_synthetic_texts(rng, 60)
    )
    unlabelled_df = make_documents(
        spark, make_synthetic_texts(rng, 480, "zorb") + make_synthetic_texts(rng, 520)
    )
    model = fit_toxicity_model(positives_df, unlabelled_df, prior=0.2)
    cue_score, baseline_score = collect_by_id(
        model.score(make_documents(spark, ["zorb", ""])), "score"
    )
    assert cue_score > 2 * baseline_score


def test_duplicate_toxic_texts_do_not_change_cues_or_weights(spark):
    rng = random.Random(14)
    # The insult is synthetic.
    toxic = make_synthetic_texts(rng, 50, "zorb")
    clean = make_synthetic_texts(rng, 200)
    long_text = make_random_text(rng, 300) + " zorb"
    baseline_model, duplicates_model = (
        fit_toxicity_model(
            make_documents(spark, toxic + copies),
            make_documents(spark, toxic + clean + copies),
            prior=0.2,
        )
        for copies in ([long_text], [long_text] * 200)
    )
    assert sorted(duplicates_model.cues) == sorted(
        baseline_model.cues
    ) and duplicates_model.weights == pytest.approx(baseline_model.weights)


def test_prior_counts_duplicate_texts_once(spark):
    docs_df = make_documents(spark, ["a", "b", "c", None, *["d"] * 10])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, None),
        (3, 1),
        (99, 1),
        *((doc_id, 0) for doc_id in range(4, 9)),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    assert estimate_prior(docs_df, labels_df) == pytest.approx((1 + 1) / (2.5 + 2))
    assert (
        estimate_prior(docs_df, labels_df.limit(0))
        == estimate_prior(docs_df.limit(0), labels_df)
        == 0.5
    )


def test_corrected_risk_recovers_true_probabilities():
    """The cue appears in 80% of the toxic rows and 10% of the clean rows, and the toxic class prior is 25%."""
    has_cue = np.concatenate([np.arange(100) < 80, np.arange(400) < 110])
    row_indices = np.flatnonzero(has_cue)
    is_positive = np.arange(500) < 100
    weight, bias = minimize_risk(
        row_indices,
        row_indices * 0,
        np.ones(len(row_indices)),
        is_positive,
        1,
        0.25,
        ToxicitySpec(penalty=0),
    )
    assert 1 / (1 + np.exp([-bias - weight, -bias])) == pytest.approx(
        [80 / 110, 20 / 290], abs=0.01
    )


def test_segmentation_minimizes_cost_and_keeps_unknown_substrings_intact():
    lexicon = {
        "best": 2.0,
        "on": 1.0,
        "line": 2.5,
        "online": 3.0,
        "casino": 4.0,
        "be": 1.0,
        "ston": 3.5,
        "no": 1.0,
    }
    segmenter = urls.Segmenter(lexicon)
    assert segmenter.words("BestOnlineCasino24.qqzzxbest") == [
        "best",
        "online",
        "casino",
        "qqzzx",
        "best",
    ]
    assert segmenter.words("q" * 5000 + "casino") == ["q" * 5000, "casino"]


def test_rare_word_in_large_vocabulary_is_not_split(spark):
    common_text = " ".join(map("".join, product("bcefghijklm", repeat=5)))
    lexicon = urls.fit_lexicon(
        make_documents(spark, [common_text, common_text, "nom nom nom nomads"]),
        required=["ads"],
    )
    assert urls.Segmenter(lexicon).words("nomads") == ["nomads"]
    assert len(lexicon) == 11**5 + 3 and sum(
        math.exp(-cost) for cost in lexicon.values()
    ) == pytest.approx(1)


def test_pruned_lexicon_segments_urls_like_full_lexicon(spark):
    rng = random.Random(17)
    docs_df = make_documents(
        spark, [make_random_text(rng, 3000, "abcd"), "z" * 24, None]
    )
    url_parts = [
        make_random_text(rng, 3, "abcdeAé").replace(" ", "") for _ in range(60)
    ] + ["a" + "z" * 25, "ads"]
    urls_df = make_documents(
        spark,
        [
            None,
            "x",
            *(
                f"http://{host}/{path}"
                for host, path in zip(url_parts[::2], url_parts[1::2])
            ),
        ],
    )
    full, pruned = (
        urls.fit_lexicon(docs_df, required=["ads", "ab"], urls=target_urls, url="text")
        for target_urls in (None, urls_df)
    )
    assert pruned.items() < full.items() and max(pruned.values()) == max(full.values())
    assert list(map(urls.Segmenter(pruned).words, url_parts)) == list(
        map(urls.Segmenter(full).words, url_parts)
    )
    assert urls.fit_lexicon(
        docs_df.limit(0), required=["ads"], urls=urls_df, url="text"
    ) == {"ads": 0}


def test_url_model_blocks_unseen_word_combinations(spark):
    blocked_words = ["casino", "poker", "cheap", "pills"]
    allowed_words = ["garden", "school", "river", "music"]
    lexicon = urls.fit_lexicon(
        make_documents(
            spark, [" ".join(blocked_words[1:] + allowed_words).title(), None]
        ),
        required=["casino"],
    )
    pairs = [
        (a, b, words is blocked_words)
        for words in (blocked_words, allowed_words)
        for a in words
        for b in words
        if a != b
    ]
    examples = [
        (f"http://{a}{b}.test/", blocked) for a, b, blocked in pairs if a < b
    ] + [(None, False), ("x", None)]
    model = urls.fit_url_model(
        create_local_dataframe(spark, examples, "url string, blocked boolean"), lexicon
    )
    unseen = [
        (f"https://{a}{b}.test/page", blocked) for a, b, blocked in pairs if a > b
    ]
    verdicts = collect_by_id(
        model.judge(make_documents(spark, [url for url, _ in unseen]), url="text"),
        "verdict",
    )
    assert verdicts == ["block" if blocked else "allow" for _, blocked in unseen]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "://net/es/\n#": ("net", "/es/\n", "net/es/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    model = urls.fit_url_model(
        create_local_dataframe(spark, [], "url string, blocked boolean"), {}
    )
    result_df = model.judge(make_documents(spark, list(cases)), URL_RULES, url="text")
    assert collect_by_id(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )
