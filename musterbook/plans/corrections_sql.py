"""DuckDB SQL equivalents of the poll corrections merge and revision history."""

from musterbook.plans.inputs_sql import first_row_per_key


def latest_reports(condition: str) -> str:
    """Build a subquery selecting each entry's latest report among those matching ``condition``."""
    return first_row_per_key(
        "poll_votes", "char_id, game", condition, "reported_at DESC, row_id DESC"
    )


POLL_CORRECTIONS_MERGE = f"""
SELECT char_id, game, merged.ranking, merged.votes, merged.reported_at,
       CASE WHEN early.row_id IS NULL THEN 'inserted'
            WHEN early.ranking IS DISTINCT FROM merged.ranking
              OR early.votes IS DISTINCT FROM merged.votes THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM {latest_reports("reported_at IS NOT NULL")} merged
LEFT JOIN {latest_reports("reported_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'")} early
USING (char_id, game)
"""

POLL_REVISION_HISTORY = f"""
WITH openings AS (
    FROM {first_row_per_key("poll_votes", "char_id, game, reported_at", order="row_id DESC")}
    WINDOW entry AS (PARTITION BY char_id, game ORDER BY reported_at)
    QUALIFY row_number() OVER entry = 1 OR ranking IS DISTINCT FROM lag(ranking) OVER entry
         OR votes IS DISTINCT FROM lag(votes) OVER entry)
SELECT char_id, game, (row_number() OVER entry)::INT AS version_no, ranking, votes,
       reported_at AS valid_from, lead(reported_at) OVER entry AS valid_to
FROM openings WINDOW entry AS (PARTITION BY char_id, game ORDER BY reported_at)
"""
