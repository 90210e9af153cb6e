import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm import suffix_arrays
from oddsmith.llm.induced_sorting import build_plcp_array, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
    find_contiguous_spans,
    apply_random_edits,
)


def remove_repeated_bytes_brute_force(texts, length):
    """Return the byte count, removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + length]
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        starts = {
            pos
            for pos in range(len(data) - length + 1)
            if counts[data[pos : pos + length]] > 1
        }
        covered = {
            pos
            for start, stop in find_contiguous_spans(starts)
            for pos in range(start, stop + length - 1)
        }
        results.append(
            (
                len(data),
                find_contiguous_spans(covered),
                bytes(b for pos, b in enumerate(data) if pos not in covered),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, length):
    cleaned_df = suffix_arrays.remove_repeated_bytes(
        make_documents(spark, texts), length
    )
    assert collect_by_id(
        cleaned_df, "n_bytes", "spans", "kept_bytes"
    ) == remove_repeated_bytes_brute_force(texts, length)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a", b"ab", b"aba", b"abaab" * 4]),
        max_size=80,
    ).map(b"".join)
)
def test_suffix_and_plcp_arrays_match_naive_sort(data):
    expected_order = sorted(range(len(data)), key=lambda pos: data[pos:])
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected_order], expected_order)
    ]
    assert (
        build_plcp_array(np.frombuffer(data, np.uint8), suffixes)[suffixes].tolist()
        == expected_lcp
    )


def test_finds_repeats_within_and_across_documents_without_spanning_boundaries(spark):
    rng = random.Random(1)
    passage = make_random_text(rng, 80)
    other_passage = make_random_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 30) + passage,
        passage[:200] + "#" + make_random_text(rng, 30),
        "#" + passage[-199:],
        other_passage[:150],
        other_passage[150:300],
        other_passage,
        "z" * 200,
        "y" * 201,
        "é" * 5000,
        make_random_text(rng, 9) * 6,
        make_random_text(rng, 40_000) + passage[100:350],
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("length", [1, 12, 40])
def test_resplitting_skewed_anchors_finds_all_repeats(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_arrays, "MAX_FRAGMENTS_PER_ANCHOR", 3)
    rng = random.Random(length)
    line = make_random_text(rng, 12)
    texts = [
        make_random_text(rng, 4, "ab")
        + apply_random_edits(rng, line, rng.randint(0, 3))
        + make_random_text(rng, 4, "ab")
        for _ in range(60)
    ]
    runs = ["=" * (length + extra_length) for extra_length in range(6)]
    assert_matches_brute_force(spark, [*texts, *[texts[0]] * 30, *runs, "Q"], length)
