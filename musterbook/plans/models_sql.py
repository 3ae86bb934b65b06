"""DuckDB SQL for a brute-force nearest neighbor search on growth rates."""

from musterbook.plans.inputs_sql import FIRST_GROWTHS, STAT_NAMES

_SQUARED_DISTANCE = " + ".join(
    f"(a.growth_{stat}::DOUBLE - b.growth_{stat}) ** 2" for stat in STAT_NAMES
)

SIMILAR_CHARACTERS = f"""
WITH rated AS (
    FROM (SELECT char_id, COLUMNS('growth_.*') FROM {FIRST_GROWTHS}) WHERE COLUMNS(*) IS NOT NULL),
pairs AS (
    SELECT a.char_id, b.char_id AS neighbor, {_SQUARED_DISTANCE} AS squared
    FROM rated a JOIN rated b ON a.char_id <> b.char_id)
SELECT char_id, place::INT AS place, neighbor, sqrt(squared) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY char_id ORDER BY squared, neighbor) AS place
      FROM pairs QUALIFY place <= 5)
"""
