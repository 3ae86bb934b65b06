"""Test the probability expressions against exact integer and rational arithmetic."""

import math
from fractions import Fraction
from functools import cache
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.functions import odds
from musterbook.operators.rows import create_small_df
from musterbook.plans.levelups import levelup_combinations
from tests.made_up import INT_MAX
from tests.support import duckdb_rows, rows_of

STAGES = ["n1", "n2", "p1", "p2"]
INPUT_COLUMNS = ["m", *STAGES]


def evaluate_expression(
    spark, expression: str, columns: list[str], cases, data_type: str = "int"
) -> list:
    schema = ", ".join(f"{name} {data_type}" for name in columns)
    df = create_small_df(spark, cases, schema).coalesce(1)
    return [row[0] for row in df.selectExpr(expression).collect()]


@cache
def weights(levels: int, rate: int) -> list[int]:
    """Return the binomial probability of each number of gains, scaled by ``100 ** levels``."""
    failure_rate = 100 - rate
    return [
        math.comb(levels, k) * rate**k * failure_rate ** (levels - k)
        for k in range(levels + 1)
    ]


def exact_probability(
    target: int, levels1: int, levels2: int, rate1: int, rate2: int
) -> float:
    tail_sums = [*reversed(list(accumulate(reversed(weights(levels2, rate2))))), 0]
    total = sum(
        weight * tail_sums[min(max(target - gains, 0), levels2 + 1)]
        for gains, weight in enumerate(weights(levels1, rate1))
    )
    probability = float(Fraction(total, 100 ** (levels1 + levels2)))
    return probability if probability >= odds.MIN_PROBABILITY else 0.0


def exact_combinations(
    n: int | None, k: int | None, limit: int = 10**38 - 1
) -> int | None:
    if n is None or k is None or n < 0:
        return None
    count = math.comb(n, k) if k >= 0 else 0
    return count if count <= limit else None


def exact_factorial(n: int | None) -> int | None:
    return None if n is None or n > 33 else math.factorial(max(n, 0))


def test_factorials_are_exact_up_to_38_digits(spark):
    numbers = [None, -(2**40), *range(-2, 36), 2**40]
    results = evaluate_expression(
        spark, odds.factorial("n"), ["n"], [(n,) for n in numbers], "bigint"
    )
    assert results == [exact_factorial(n) for n in numbers]


def test_combinations_are_exact_up_to_38_digits(spark):
    cases = [(n, k) for n in range(-1, 140) for k in range(-1, n + 2)]
    cases += product([None, 200, 1200, 10**6, 2 * INT_MAX], [None, *range(45)])
    results = evaluate_expression(
        spark, odds.exact_combinations("n", "k"), ["n", "k"], cases, "bigint"
    )
    assert results == [exact_combinations(n, k) for n, k in cases]


def test_combinations_as_doubles_are_null_above_1e300(spark):
    cases = list(
        product([-1, 0, 20, 1000, 1010, 1200, 5000], [-1, 0, 10, 300, 500, 600, 1199])
    )
    results = evaluate_expression(spark, odds.combinations("n", "k"), ["n", "k"], cases)
    expected = [exact_combinations(n, k, 10**300) for n, k in cases]
    assert results == [
        count and pytest.approx(float(count), rel=1e-12) for count in expected
    ]


def test_two_stage_probability_matches_known_values(spark):
    expected = {
        (1, 1, 20, 50, 0): 0.5,
        (0, 5, 5, 30, 40): 1,
        (3, 2, 2, 50, 50): 0.3125,
        (11, 5, 5, 30, 40): 0,
        (2, 1, 1, 100, 100): 1,
        (3, 1, 1, 50, 100): 0,
        (1, 0, 0, 50, 50): 0,
        (10, 12, 19, 20, 20): 0.074599869414,
        (15, 19, 19, 45, 55): 0.929375521415,
        (None, 1, 1, 50, 50): None,
        (0, -1, 1, 50, 50): None,
        (0, 1, 1, 50, 101): None,
        (0, 1, None, 50, 50): None,
    }
    results = evaluate_expression(
        spark, odds.two_stage_probability(*INPUT_COLUMNS), INPUT_COLUMNS, expected
    )
    assert results == pytest.approx(list(expected.values()), abs=1e-12)


def test_extreme_tail_probabilities_preserve_relative_precision(spark):
    cases = [
        (target, 1200, levels2, rate1, 85)
        for target, levels2, rate1 in product(
            [1, 200, 640, 1050, 1190], [0, 90], [1, 50, 99]
        )
    ]
    results = evaluate_expression(
        spark, odds.two_stage_probability(*INPUT_COLUMNS), INPUT_COLUMNS, cases
    )
    assert results == pytest.approx(
        [exact_probability(*case) for case in cases], rel=1e-10, abs=0
    )
    assert any(0 < probability < 1e-150 for probability in results)


def test_two_stage_probability_handles_int_max_level_counts(spark):
    case = (INT_MAX, INT_MAX, INT_MAX, 50, 50)
    results = evaluate_expression(
        spark, odds.two_stage_probability(*INPUT_COLUMNS), INPUT_COLUMNS, [case]
    )
    assert results == pytest.approx([0.5], abs=1e-3)


levels = st.integers(0, 70)
rate_strategy = st.integers(0, 100)
questions = st.tuples(st.integers(-2, 90), levels, levels, rate_strategy, rate_strategy)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(cases=st.lists(questions, min_size=40, max_size=40))
def test_probabilities_match_exact_arithmetic_in_either_stage_order(spark, cases):
    forward_expr = odds.two_stage_probability(*INPUT_COLUMNS)
    swapped_expr = odds.two_stage_probability("m", "n2", "n1", "p2", "p1")
    first_stage_expr = odds.probability_of_at_least("m", "n1", "p1")
    results = evaluate_expression(
        spark,
        f"array({forward_expr}, {swapped_expr}, {first_stage_expr})",
        INPUT_COLUMNS,
        cases,
    )
    for (target, levels1, levels2, rate1, rate2), result in zip(cases, results):
        two_stage_prob = exact_probability(target, levels1, levels2, rate1, rate2)
        expected = [
            two_stage_prob,
            two_stage_prob,
            exact_probability(target, levels1, 0, rate1, 0),
        ]
        assert result == pytest.approx(expected, rel=1e-12, abs=0)


def test_single_stage_distribution_sums_to_one(spark):
    stages = list(product([0, 1, 19, 64, 3000], [0, 1, 50, 100]))
    pmf_expr = (
        f"transform(sequence(0, n), k -> {odds.probability_of_exactly('k', 'n', 'p')})"
    )
    totals = [
        math.fsum(pmf)
        for pmf in evaluate_expression(spark, pmf_expr, ["n", "p"], stages)
    ]
    assert totals == pytest.approx([1] * len(stages), rel=1e-10)


@pytest.mark.parametrize("confidence", [0.999, 0.9, 0.5, 0.1])
def test_gains_at_confidence_returns_largest_gain_meeting_threshold(spark, confidence):
    cases = list(
        product([0, 1, 7, 40], [0, 2, 19], [0, 1, 10, 50, 90, 100], [0, 50, 99])
    )
    expected = [
        max(
            m
            for m in range(case[0] + case[1] + 1)
            if exact_probability(m, *case) > confidence - 1e-9
        )
        for case in cases
    ]
    assert (
        evaluate_expression(
            spark, odds.gains_at_confidence(confidence, *STAGES), STAGES, cases
        )
        == expected
    )


def test_sql_functions_can_be_registered_twice_and_called_by_name(spark):
    odds.register_sql_functions(spark)
    odds.register_sql_functions(spark)
    select_list = (
        "exact_factorial(21), combinations(20, 10), levelup_chance(1, 1, 20, 12.5, 0)"
    )
    factorial, combinations, probability = spark.sql(f"SELECT {select_list}").first()
    assert (factorial, combinations, probability) == (
        51090942171709440000,
        184756,
        pytest.approx(0.125),
    )


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
def test_levelup_combinations_are_exact_for_every_request(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    requests_sql = "SELECT DISTINCT request_id, levels1 + levels2, target_gains FROM levelup_requests"
    assert rows_of(levelup_combinations(spark, data_dir)) == sorted(
        (
            request_id,
            total_levels,
            exact_factorial(total_levels),
            exact_combinations(total_levels, target),
        )
        for request_id, total_levels, target in duckdb_rows(data_dir, requests_sql)
    )
