"""DuckDB SQL equivalents of the CSV validation reports."""

from musterbook.plans.inputs_sql import first_row_per_key, union_all

FILE_LINES = r"""
    [[IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)
      FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
     FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')]"""

_FILES = f"""(
    SELECT file_id, kind, sent_at,
        CASE kind WHEN 'votes' THEN ['ranking', 'char_id', 'game', 'votes']
                  WHEN 'gender' THEN ['char_id', 'game', 'is_male', 'is_female']
                  WHEN 'skills' THEN ['char_id', 'personal_skill', 'description'] END AS declared,
        {FILE_LINES} AS lines,
        lines[1] AS titles
    FROM csv_files)"""

_COLUMNS = (
    "char_id game ranking votes is_male is_female personal_skill description".split()
)

_BOUND_FIELDS = ", ".join(
    f"""IF(list_contains(declared, '{name}'),
        nullif(fields[list_position(titles, '{name}')], ''), NULL) AS {name}"""
    for name in _COLUMNS
)

_RECORDS = f"""(
    SELECT file_id, record_no::INT AS record_no, kind, sent_at, {_BOUND_FIELDS}
    FROM (SELECT * EXCLUDE lines, unnest(lines[2:]) AS fields,
                 generate_subscripts(lines[2:], 1) AS record_no
          FROM {_FILES} WHERE list_has_all(titles, declared)))"""


def _matches_integer_pattern(column: str) -> str:
    return f"regexp_full_match({column}, ' *[-+]?[0-9]+ *')"


def parse_integer(column: str) -> str:
    return f"IF({_matches_integer_pattern(column)}, try_cast({column} AS INT), NULL)"


def parse_flag(column: str) -> str:
    return f"CASE trim({column}, ' ') WHEN '1' THEN true WHEN '0' THEN false END"


_TYPED_RECORDS = f"""(
    SELECT * REPLACE ({parse_integer("ranking")} AS ranking, {parse_integer("votes")} AS votes,
                      {parse_flag("is_male")} AS is_male, {parse_flag("is_female")} AS is_female),
           list_count([r.ranking, r.votes, r.is_male, r.is_female]) AS filled
    FROM {_RECORDS} r)"""

_VALID_ENTRY_KEY = "length(char_id) <= 64 AND length(game) <= 64"

WELL_FORMED_VOTES = f"""(
    FROM {_TYPED_RECORDS} WHERE {_VALID_ENTRY_KEY} AND ranking IS NOT NULL AND votes IS NOT NULL)"""

LOADED_VOTES = first_row_per_key(
    WELL_FORMED_VOTES, "char_id, game", order="file_id, record_no"
)

LOADED_GENDER = first_row_per_key(
    _TYPED_RECORDS,
    "char_id, game",
    f"{_VALID_ENTRY_KEY} AND is_male IS NOT NULL AND is_female IS NOT NULL",
    "file_id, record_no",
)

FIRST_SKILLS = first_row_per_key(
    _RECORDS,
    "char_id",
    "length(char_id) <= 64 AND length(personal_skill) <= 64 AND length(description) <= 1024",
    "file_id, record_no",
)

CSV_RECORD_SCAN = f"SELECT * EXCLUDE sent_at FROM {_RECORDS}"

CSV_FILE_AUDIT = f"""
WITH read AS (
    SELECT file_id, [name FOR name IN declared IF NOT list_contains(titles, name)] AS missing,
           len([t FOR t IN titles IF NOT list_contains(declared, t)])::INT AS extra_columns,
           len(lines) - 1 AS records,
           len([1 FOR line IN lines IF len(line) < len(titles)]) AS short_records,
           len([1 FOR line IN lines IF len(line) > len(titles)]) AS long_records
    FROM {_FILES} WHERE declared IS NOT NULL AND titles IS NOT NULL)
SELECT file_id,
       CASE WHEN kind NOT IN ('votes', 'gender', 'skills') THEN 'unknown_kind'
            WHEN missing IS NULL THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'usable' END AS status,
       IF(len(missing) = 0, '', array_to_string(missing, ',')) AS missing_columns,
       extra_columns, records, short_records, long_records
FROM csv_files LEFT JOIN read USING (file_id)
"""

CSV_TYPED_INGEST = f"""
SELECT file_id, record_no, kind, char_id, game, ranking, votes, is_male, is_female,
       (filled - list_count([ranking, votes]) - list_count([is_male, is_female]))::INT
           AS failed_fields
FROM {_TYPED_RECORDS} WHERE kind IN ('votes', 'gender')
"""

_VIOLATION_EXPRESSIONS = {
    **{
        name: f"""CASE WHEN NOT {_matches_integer_pattern(name)} THEN 'not_integer'
            WHEN {parse_integer(name)} IS NULL THEN 'out_of_range' END"""
        for name in ("ranking", "votes")
    },
    **{
        name: f"IF({parse_flag(name)} IS NULL, 'not_flag', NULL)"
        for name in ("is_male", "is_female")
    },
    **{
        name: f"IF(length({name}) > {1024 if name == 'description' else 64}, 'too_long', NULL)"
        for name in ("char_id", "game", "personal_skill", "description")
    },
}

CSV_DOMAIN_VIOLATIONS = f"WITH records AS {_RECORDS}\n" + union_all(
    f"""SELECT file_id, record_no, '{name}' AS column_name, {name} AS raw_text, {expression} AS problem
        FROM records WHERE raw_text IS NOT NULL AND problem IS NOT NULL"""
    for name, expression in _VIOLATION_EXPRESSIONS.items()
)
