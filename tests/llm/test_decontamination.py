import random

import pytest

from oddsmith.execution import create_local_dataframe
from oddsmith.llm import decontamination
from oddsmith.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    edit_distance,
    make_random_text,
    apply_random_edits,
    split_words,
)


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def expected_match_edits(item, text, edit_rate):
    """Return the edit distance of a single-passage item's full match, else its best window match, else None."""
    edits = edit_distance(item, text, anywhere=True)
    if edits <= edit_rate * len(item) + 1e-9:
        return edits
    window_edits = (
        edit_distance(item[start : start + 80], text, anywhere=True)
        for start in range(len(item) - 79)
    )
    return min(
        (edits for edits in window_edits if edits <= edit_rate * 80 + 1e-9),
        default=None,
    )


@pytest.mark.parametrize(
    "edit_rate, block_chars, hits_at_once", [(0.1, 10**6, 10**6), (0.2, 150, 50)]
)
def test_candidate_filter_preserves_all_full_alignment_matches(
    spark, monkeypatch, edit_rate, block_chars, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(6)
    items = [make_random_text(rng, rng.randint(9, 16), "abcé") for _ in range(5)]
    edited_items = [
        apply_random_edits(rng, rng.choice(items), rng.randint(0, int(150 * edit_rate)))
        for _ in range(70)
    ]
    texts = [
        make_random_text(rng, rng.randint(0, 4), "abcé")
        + text
        + make_random_text(rng, rng.randint(0, 4), "abcé")
        for text in edited_items
    ]
    texts += [*EDGE_CASE_TEXTS, items[0][:35], items[0][35:], items[1] + items[2]]
    expected = []
    for text in texts:
        distances = [
            expected_match_edits(
                item, " ".join(split_words(f"^{text}$"))[1:-1], edit_rate
            )
            for item in items
        ]
        matches = {
            item_id: edits
            for item_id, edits in enumerate(distances)
            if edits is not None
        }
        expected.append(
            (bool(matches), min(matches.values(), default=None), list(matches))
        )
    options = {"edit_rate": edit_rate, "block_chars": block_chars}
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items)), **options
    )
    assert collect_by_id(result_df, "contaminated", "min_edits", "item_ids") == expected
    assert 20 < sum(is_contaminated for is_contaminated, _, _ in expected) < 70


def test_detects_excerpt_at_any_offset(spark):
    rng = random.Random(15)
    items = [
        make_random_text(rng, 100).replace(" ", "-")[:length]
        for length in (81, 150, 233, 400)
    ]
    excerpts = [
        (item_id, item[start : start + 80])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 79)
    ]
    excerpts += [(1, items[1][:112]), (2, items[2][26:206])]
    texts = [
        f"{make_random_text(rng, 5)} {excerpt} {make_random_text(rng, 5)}"
        for _, excerpt in excerpts
    ] + [items[2][80:151], items[2]]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert collect_by_id(result_df, "n_passages", "item_ids") == [
        (1, [item_id]) for item_id, _ in excerpts
    ] + [(0, []), (2, [2])]
    assert collect_by_id(result_df, "min_edits")[-4:] == [0, 0, None, 0]


def test_edited_excerpts_match_full_alignment_of_every_window(spark):
    rng = random.Random(16)
    item = make_random_text(rng, 40, "abcé")[:120].strip()
    texts = [
        apply_random_edits(rng, item[start : start + 84], rng.randint(5, 13))
        for start in range(36)
    ]
    expected = [
        expected_match_edits(item, " ".join(split_words(f"^{text}$"))[1:-1], 0.1)
        for text in texts
    ]
    assert (
        collect_by_id(
            find_contamination(
                make_documents(spark, texts), make_benchmark(spark, [(1, item)])
            ),
            "min_edits",
        )
        == expected
    )
    assert None in expected and 8 in expected


def test_normalizes_case_and_whitespace_and_handles_edge_case_items(spark):
    rng = random.Random(7)
    item = make_random_text(rng, 300)
    null_id_item = make_random_text(rng, 12)
    items = [
        (1, item),
        (2, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    texts = [
        make_random_text(rng, 200_000) + item[700:950].upper().replace(" ", " \n"),
        null_id_item,
        "x",
        make_random_text(rng, 500),
    ]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_by_id(result_df, "contaminated", "item_ids") == [
        (True, [1, 2]),
        (True, []),
        (False, []),
        (False, []),
    ]
    assert (
        collect_by_id(
            find_contamination(make_documents(spark, texts), make_benchmark(spark, [])),
            "contaminated",
        )
        == [False] * 4
    )
