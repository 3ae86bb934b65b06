"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from musterbook.plans.corrections_sql import latest_reports
from musterbook.plans.csv_checks_sql import WELL_FORMED_VOTES
from musterbook.plans.inputs_sql import DISTINCT_REQUESTS, WEAPON_USERS
from musterbook.plans.levelups_sql import with_probability

STREAM_CSV_INGEST = f"""
SELECT file_id, record_no, sent_at, ranking, char_id, game, votes FROM {WELL_FORMED_VOTES}
"""

STREAM_POLL_STANDINGS = f"""
SELECT game, count(*) AS entries, sum(votes)::BIGINT AS total_votes,
       first(char_id ORDER BY votes DESC, char_id) AS leader, max(votes) AS leader_votes,
       max(reported_at) AS last_reported_at
FROM {latest_reports("votes IS NOT NULL AND reported_at IS NOT NULL")} GROUP BY game
"""

STREAM_POLL_GENDER_JOIN = """
SELECT v.row_id AS vote_row_id, g.row_id AS gender_row_id, char_id, game, ranking, votes,
       is_male, is_female
FROM poll_votes v JOIN poll_gender g USING (char_id, game)
WHERE abs(epoch_us(v.reported_at) - epoch_us(g.reported_at)) <= 72 * 3600000000
"""

STREAM_RECLASS_VALIDATION = """
SELECT row_id, char_id, base_class,
       CASE WHEN coalesce(char_id, '') = '' OR coalesce(base_class, '') = '' THEN 'missing_value'
            WHEN NOT EXISTS (FROM character_roster c WHERE c.char_id = l.char_id)
                THEN 'unknown_character'
            WHEN is_promoted IS NULL THEN 'unknown_class'
            WHEN is_promoted THEN 'promoted_class' ELSE 'accepted' END AS verdict
FROM reclasses l LEFT JOIN class_catalog ON class_name = base_class
"""

STREAM_WEAPON_COVERAGE = f"""
SELECT weapon_type, count(*) AS character_count, count(*) FILTER (direct) AS base_count
FROM {WEAPON_USERS} GROUP BY ALL
"""

STREAM_LEVELUP_SCORING = f"""
SELECT request_id, asked_at,
       CASE WHEN list_count([target_gains, levels1, levels2, rate1, rate2]) < 5 THEN 'missing'
            WHEN probability IS NULL THEN 'out_of_range' ELSE 'scored' END AS status,
       probability
FROM {with_probability(DISTINCT_REQUESTS)}
"""

STREAM_REQUEST_WINDOWS = f"""
SELECT to_timestamp((floor(epoch(asked_at) / 21600) - back) * 21600) AS window_start, stat,
       count(*) AS requests,
       count(*) FILTER (target_gains > levels1::BIGINT + levels2) AS impossible_requests
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {DISTINCT_REQUESTS})
WHERE asked_at IS NOT NULL AND stat IS NOT NULL GROUP BY ALL
"""
