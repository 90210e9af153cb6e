import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsmith.llm.lines import (
    generate_deletion_variants,
    remove_repeated_lines,
    is_within_edit_distance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    edit_distance,
    make_random_text,
    apply_random_edits,
    split_words,
)


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_edit_distance_check_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_deletion_variant_hashes_match_subsequence_hashes():
    def get_variant_hashes(lines, max_edits):
        return {
            variant
            for _, variants, _ in generate_deletion_variants(pa.array(lines), max_edits)
            for variant in variants
        }

    line = "ab\U0001f600cca"
    subsequences = {
        "".join(chars) for length in (4, 5, 6) for chars in combinations(line, length)
    }
    assert get_variant_hashes([line], 2) == get_variant_hashes(
        list(subsequences), 0
    ) and len(get_variant_hashes([line], 2)) == len(subsequences)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_line_iff_earlier_line_is_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        make_random_text(rng, rng.randint(1, 4), "abé") for _ in range(12)
    ] + ["ab", "ba", ""]
    edited_docs = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3), "abé")
            for _ in range(4)
        ]
        for _ in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *map("\n".join, edited_docs)]
    seen_lines, expected = set(), []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            if not split_words(line) or all(
                edit_distance(line, seen_line) > max_edits for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.update([line] if split_words(line) else [])
        expected.append(
            (
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert (
        collect_by_id(
            remove_repeated_lines(make_documents(spark, texts), max_edits),
            "text",
            "n_lines",
            "n_removed",
        )
        == expected
    )


def test_compares_long_lines_without_truncation(spark):
    line = make_random_text(random.Random(3), 12_000)
    texts = [line, line[:-1], f"{line}!!", "=" * 100_000, "=" * 100_001]
    assert collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)), "n_removed"
    ) == [0, 1, 0, 0, 1]


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    deduplicated_df = remove_repeated_lines(
        make_documents(spark, ["first\n" + " \n" * 200_000 + "first\nlast"])
    )
    assert collect_by_id(
        deduplicated_df.where("text LIKE '% \nlast'"), "n_lines", "n_removed"
    ) == [(200_003, 1)]
