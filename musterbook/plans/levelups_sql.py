"""DuckDB SQL equivalents of the level-up probability jobs, which enumerate every outcome."""

from musterbook.plans.inputs_sql import CHARACTERS, DISTINCT_REQUESTS

_STAGE_COLUMNS = "levels1, levels2, rate1, rate2"


def _stage_is_valid(stage: int) -> str:
    return f"levels{stage} >= 0 AND rate{stage} BETWEEN 0 AND 100"


def _binomial_pmf(stage: int) -> str:
    n = f"levels{stage}"
    k = f"gains{stage}"
    p = f"(rate{stage} / 100)"
    return f"""CASE rate{stage} WHEN 0 THEN ({k} = 0)::DOUBLE WHEN 100 THEN ({k} = {n})::DOUBLE
        ELSE exp(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - {k} + 1)
                 + {k} * ln({p}) + ({n} - {k}) * ln(1 - {p})) END"""


def _clamp_underflow(probability: str) -> str:
    return f"IF({probability} < 1e-250, 0, {probability})"


def _explode_gains(relation: str, stage: int) -> str:
    return f"""(SELECT *, unnest(generate_series(0, levels{stage})) AS gains{stage}
        FROM {relation} WHERE {_stage_is_valid(stage)})"""


def _joint_outcomes(relation: str, columns: str) -> str:
    """Enumerate gain pairs and their joint probability per distinct valid ``columns`` combination."""
    gain_pairs = _explode_gains(
        _explode_gains(f"(SELECT DISTINCT {columns} FROM {relation})", 1), 2
    )
    return f"""(SELECT {columns}, gains1 + gains2 AS gains, {_binomial_pmf(1)} * {_binomial_pmf(2)} AS chance
        FROM {gain_pairs})"""


def with_probability(relation: str) -> str:
    """Add the probability of at least target_gains gains over both stages to ``relation``."""
    param_columns = f"target_gains, {_STAGE_COLUMNS}"
    return f"""(FROM {relation} LEFT JOIN (
        SELECT {param_columns}, {_clamp_underflow("fsum(IF(gains >= target_gains, chance, 0))")} AS probability
        FROM {_joint_outcomes(relation, param_columns)} GROUP BY ALL) USING ({param_columns}))"""


LEVELUP_PROBABILITY = (
    f"SELECT request_id, probability FROM {with_probability(DISTINCT_REQUESTS)}"
)


def _tail_probability(stage: int) -> str:
    probability = f"fsum(IF(gains{stage} >= target_gains, {_binomial_pmf(stage)}, 0))"
    return f"""(SELECT request_id, {_clamp_underflow(probability)} AS tail{stage}
        FROM {_explode_gains(DISTINCT_REQUESTS, stage)} WHERE target_gains IS NOT NULL GROUP BY ALL)"""


LEVELUP_STAGE_TAILS = f"""
SELECT request_id, tail1, tail2
FROM {DISTINCT_REQUESTS} LEFT JOIN {_tail_probability(1)} USING (request_id) LEFT JOIN {_tail_probability(2)} USING (request_id)
"""

LEVELUP_GAIN_DISTRIBUTION = f"""
SELECT request_id, gains1::INT AS gains, {_clamp_underflow(_binomial_pmf(1))} AS probability
FROM {_explode_gains(DISTINCT_REQUESTS, 1)}
"""

LEVELUP_GAIN_QUANTILES = f"""
WITH tails AS (
    SELECT {_STAGE_COLUMNS}, gains,
           sum(fsum(chance)) OVER (PARTITION BY {_STAGE_COLUMNS} ORDER BY gains DESC) + 1e-9 AS at_least
    FROM {_joint_outcomes(DISTINCT_REQUESTS, _STAGE_COLUMNS)} GROUP BY {_STAGE_COLUMNS}, gains)
SELECT {_STAGE_COLUMNS}, requests,
       max(gains::INT) FILTER (at_least > 0.9) AS safe_gains,
       max(gains::INT) FILTER (at_least > 0.5) AS usual_gains,
       max(gains::INT) FILTER (at_least > 0.1) AS lucky_gains,
       ((levels1::BIGINT * rate1 + levels2::BIGINT * rate2) * 0.01)::DECIMAL(18, 4)
           AS expected_gains
FROM tails
JOIN (SELECT {_STAGE_COLUMNS}, count(*) AS requests FROM {DISTINCT_REQUESTS} GROUP BY ALL) USING ({_STAGE_COLUMNS})
GROUP BY ALL
"""

LEVELUP_ODDS_BY_CHARACTER = f"""
SELECT char_id, class_name, count(*) AS requests, count(probability) AS valid_requests,
       avg(probability) AS mean_probability
FROM {with_probability(DISTINCT_REQUESTS)} JOIN {CHARACTERS} USING (char_id) GROUP BY ALL
"""

LEVELUP_SQL_FUNCTIONS = f"""
WITH questions AS (
    FROM (SELECT target_gains, {_STAGE_COLUMNS}, count(*) AS requests FROM {DISTINCT_REQUESTS} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
counted AS (
    SELECT *, IF(target_gains BETWEEN 0 AND levels2, lgamma(levels2 + 1) - lgamma(target_gains + 1)
                 - lgamma(levels2 - target_gains + 1), NULL) AS log_ways
    FROM {with_probability("questions")})
SELECT target_gains, {_STAGE_COLUMNS}, requests,
       IF(levels1 <= 33, factorial(greatest(levels1, 0)), NULL)::DECIMAL(38, 0) AS orderings,
       CASE WHEN levels2 < 0 OR log_ways > ln(1e300) THEN NULL
            ELSE coalesce(round(exp(log_ways)), 0) END AS ways,
       probability
FROM counted
"""
