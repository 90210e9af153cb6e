import random

import pytest

from oddsmith.llm import substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
    find_contiguous_spans,
    replace_random_words,
    split_words,
)


def assert_matches_brute_force(spark, texts, window):
    seen, expected = set(), []
    for words in map(split_words, texts):
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            duplicate_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        expected.append(
            (
                len(words),
                find_contiguous_spans(duplicate_positions),
                [word for i, word in enumerate(words) if i not in duplicate_positions],
            )
        )
    actual = collect_by_id(
        substrings.remove_repeated_passages(make_documents(spark, texts), window),
        "n_words",
        "spans",
        "text",
    )
    assert [
        (n_words, spans, split_words(text)) for n_words, spans, text in actual
    ] == expected
    assert all(
        text == original
        for (_, spans, text), original in zip(actual, texts)
        if not spans
    )


def test_removes_duplicate_passages_regardless_of_offset_and_whitespace(spark):
    rng = random.Random(2)
    source_words = make_random_text(rng, 400).split()
    shifted_texts = [
        f"{make_random_text(rng, n + 1)} {' '.join(source_words[31 * n : 31 * n + 20])} {make_random_text(rng, 3)}"
        for n in range(11)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(source_words),
        *shifted_texts,
        " ".join(source_words[5:24]) + " end",
        "\t\n".join(source_words[50:90]),
        " ".join(source_words[50:90]).upper(),
        "ha " * 3000,
        make_random_text(rng, 60_000) + " " + " ".join(source_words[:30]),
    ]
    assert_matches_brute_force(spark, texts, 20)


@pytest.mark.parametrize("window, max_hits", [(1, 256), (5, 2), (8, 256), (20, 3)])
def test_finds_all_duplicates_with_frequent_blocks_and_varied_contexts(
    spark, monkeypatch, set_conf, window, max_hits
):
    monkeypatch.setattr(substrings, "MAX_HITS_PER_BLOCK", max_hits)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(window)
    passage = make_random_text(rng, 45)
    texts = [replace_random_words(rng, passage, rng.randint(0, 3)) for _ in range(50)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(30)]
    assert_matches_brute_force(spark, texts, window)


def test_removes_words_with_their_trailing_whitespace(spark):
    deduplicated_df = substrings.remove_repeated_passages(
        make_documents(spark, ["a b c", " x\na  b c\ty z ", "q a b c "]), 3
    )
    assert collect_by_id(deduplicated_df, "text") == ["a b c", " x\ny z ", "q "]
