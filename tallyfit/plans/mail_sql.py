"""DuckDB reference queries for the jobs in ``mail``."""

from tallyfit.plans.common_sql import STATISTICS, parse_double_sql, side

_WITH_PARSED_LINES = f"""
WITH lines AS (
    SELECT mail_id, list_transform(cells, lambda cell: {parse_double_sql("cell")}) AS numbers
    FROM (SELECT mail_id, string_split(raw_line, ',') AS cells FROM mail_rows)
    WHERE len(cells) = 58
)
"""

COLUMN_PROFILE = f"""{_WITH_PARSED_LINES}, names AS (
    SELECT row_number() OVER (ORDER BY line_no) AS place,
           replace(replace(split_part(raw_line, ':', 1), ';', 'semicolon'), '(', 'leftp') AS name
    FROM mail_names
), cells AS (
    SELECT mail_id, unnest(range(1, 59)) AS place, unnest(numbers) AS value FROM lines
)
SELECT place::INT AS position, if(place = 58, 'labels', name) AS column_name,
       count(value) AS value_count, count(mail_id) - count(value) AS missing_count, {STATISTICS}
FROM names LEFT JOIN cells USING (place)
GROUP BY place, name
"""

PREPARED_SPLITS = f"""{_WITH_PARSED_LINES}
SELECT mail_id, {side("mail_id", 0.7)} AS side, numbers[1:57] AS features, numbers[58] AS label
FROM lines
WHERE list_count(numbers) = 58 AND numbers[58] IN (0, 1)
"""
