"""Tests for column functions against hand-computed results."""

import math
from datetime import datetime

import pytest

from oddsmith.execution import create_local_dataframe
from oddsmith.functions import columns, dates, metrics, numbers, text, vectors
from tests.awkward_tables import INF, NAN
from tests.comparing import values


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against ``(*inputs, expected)`` test cases."""

    def assert_expression_results(expression, schema, *cases):
        df = create_local_dataframe(spark, [case[:-1] for case in cases], schema)
        expected = [
            pytest.approx(output) if isinstance(output, float) else output
            for *_, output in cases
        ]
        assert values(df.select(expression)) == expected

    return assert_expression_results


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_timestamps_and_months_ignore_session_time_zone(check, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    check(
        dates.epoch_to_timestamp("s"),
        "s bigint",
        (0, datetime(1970, 1, 1)),
        (-62135596800, datetime.min),
        (253402300799, datetime(9999, 12, 31, 23, 59, 59)),
        (253402300800, None),
        (-(2**63), None),
        (None, None),
    )
    check(
        dates.month_of("s"),
        "s bigint",
        (1580515199, 1),
        (1580515200, 2),
        (-1, 12),
        (2**62, None),
    )


def test_whole_days_are_floored_and_never_overflow(check):
    extremes = (-(2**63), 2**63 - 1)
    intervals = [
        (0, 30 * 86400),
        (1, 30 * 86400),
        (82800, 90000),
        (5, 4),
        (-86401, 86399),
        extremes,
        extremes[::-1],
    ]
    cases = [(start, end, (end - start) // 86400) for start, end in intervals]
    check(
        dates.whole_days_between("a", "b"),
        "a bigint, b bigint",
        *cases,
        (None, 1, None),
    )


def test_word_count_matches_python_split(check):
    separator_cases = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    texts = [
        "",
        "  ",
        " a  b ",
        "NA",
        "word " * 50_000,
        "é " * 50_000,
        *separator_cases,
    ]
    check(
        text.word_count("t"),
        "t string",
        *((sample, len(sample.split())) for sample in texts),
        (None, None),
    )


def test_char_length_counts_code_points(check):
    check(
        text.char_length("t"),
        "t string",
        ("\U0001f600", 1),
        ("e\u0301", 2),
        (" a ", 3),
        (None, None),
    )


def test_parent_category_requires_valid_json_with_string_slug(check):
    # Synthetic documents that are deliberately malformed or lack a valid slug.
    invalid_docs = ["", "{}", '{"slug":7}', '{"slug":null}', '{"slug":["a"]}']
    invalid_docs += ['{"slug":"a"', '{"slug":"a"}}', "{'slug':'a'}"]
    invalid_docs += [
        '{"a":{"slug":"b"}}',
        '{"Slug":"a"}',
        '{"slug":"a"},{"slug":"b"}',
        '{"slug":"a"}]',
        '"slug"',
        None,
    ]
    check(
        text.parent_category("c"),
        "c string",
        ('{"slug":"games/tabletop","position":1}', "games"),
        (' {"position": 1, "slug": "art"}\n', "art"),
        ('{"slug":"vid\\u00e9o\\/odds/ends"}', "vidéo"),
        ('{"slug":"7"}', "7"),
        ('{"slug":"/x"}', ""),
        *((document, None) for document in invalid_docs),
    )


def test_map_values_keeps_unmapped_values_only_if_type_is_unchanged(check):
    check(
        columns.map_values("s", {"a": "b", "b": "c"}),
        "s string",
        ("a", "b"),
        ("b", "c"),
        ("z", "z"),
    )
    check(
        columns.map_values("s", {"no": 0, "yes": 1}),
        "s string",
        ("no", 0),
        ("yes", 1),
        ("Yes", None),
        (None, None),
    )


def test_flags_convert_to_integers_categories_and_indicators(check):
    check(
        columns.as_category(columns.bool_to_int("f")),
        "f boolean",
        (True, "1"),
        (False, "0"),
        (None, None),
    )
    check(
        columns.indicator("a.`b", "1"), "`a.``b` int", (1, 1.0), (0, 0.0), (None, 0.0)
    )


def test_rounding_is_half_even_and_invalid_ratios_are_null(check):
    cases = [
        (1001.0, 40, 25.02),
        (3.0, 8, 0.38),
        (-3.0, 8, -0.38),
        (1.0, 0, None),
        (NAN, 2, None),
        (INF, 2, None),
    ]
    check(numbers.rounded_ratio("a", "b"), "a double, b bigint", *cases)
    check(numbers.round_score("a", 2), "a double", (0.125, 0.12), (0.135, 0.14))


def test_errors_are_clipped_to_the_unit_interval(check):
    cases = [(0.1, 0.95, 0.05), (0.1, 0.03, 0.03), (0.1, 0.5, 0.1), (0.9, 0.3, 0.3)]
    cases += [(None, 0.3, None), (0.1, None, None)]
    check(numbers.clip_error("e", "m"), "e double, m double", *cases)


@pytest.mark.parametrize(
    ("name", "mixed", "never_positive", "only_negatives"),
    [
        ("accuracy", 0.8, 0.6, 1.0),
        ("sensitivity", 0.5, 0.0, None),
        ("specificity", 1.0, 1.0, 1.0),
        ("ppv", 1.0, None, None),
        ("npv", 0.75, 0.6, 1.0),
        ("balanced_accuracy", 0.75, 0.5, 1.0),
        ("f1", 2 / 3, 0.0, 0.0),
        ("hard_log_loss", 7.208731, 14.417461, 0.0),
        ("bic", 17.636337, 32.053799, 2 * math.log(3)),
    ],
)
def test_metrics(check, name, mixed, never_positive, only_negatives):
    cases = [
        (3, 0, 1, 1, mixed),
        (3, 0, 2, 0, never_positive),
        (3, 0, 0, 0, only_negatives),
    ]
    check(
        metrics.get_metric(name),
        "tn int, fp int, fn int, tp int",
        *cases,
        (0, 0, 0, 0, 0.0 if name == "f1" else None),
    )


def test_log_loss_is_finite_when_true_label_has_zero_probability(check):
    cases = [
        (1, 0.0, 52 * math.log(2)),
        (0, 0.75, math.log(4)),
        (1, NAN, None),
        (1, 1.5, None),
    ]
    check(metrics.row_log_loss("y", "p"), "y int, p double", *cases)


def test_is_vector_requires_finite_values_and_expected_length(check):
    invalid_vectors = [None, [1.0], [1.0, None], [1.0, NAN], [1.0, -INF]]
    check(
        vectors.is_vector("v", 2),
        "v array<float>",
        ([1.0, 2.0], True),
        *((vector, False) for vector in invalid_vectors),
    )


@pytest.mark.parametrize("width", [3, 500])
def test_dot_product_at_any_width(check, width):
    ones = [1.0] * width
    cases = [
        (ones, [2.0] * width, 2.0 * width),
        (ones, [None, *ones[1:]], None),
        (ones, ones[1:], None),
    ]
    check(vectors.dot("a", "b"), "a array<double>, b array<double>", *cases)
