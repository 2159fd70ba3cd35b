"""DuckDB SQL reference queries for the jobs in ``bikes``."""

from tallyfit.plans.common_sql import parse_double_sql, side

_CODES = "season, yr, mnth, hr, holiday, weekday, workingday, weathersit"
_MEASURES = "temp, atemp, hum, windspeed"
_COLUMNS = f"{_CODES}, {_MEASURES}, casual, registered, cnt"
_NUMERIC_CASTS = ", ".join(
    f"{parse_double_sql(name)} AS {name}" for name in _COLUMNS.split(", ")
)

TYPED_TABLE = f"SELECT instant, {_NUMERIC_CASTS} FROM bike_hours"

FEATURE_VECTORS = f"""
SELECT instant, [{_CODES}, {_MEASURES}] AS features, cnt AS label
FROM ({TYPED_TABLE})
WHERE list_count([{_CODES}, {_MEASURES}, cnt]) = 13
"""

VALIDATION_COUNTS = f"""
WITH rules(column_name, low, high, whole) AS (
    VALUES ('season', 1, 4, true), ('yr', 0, 1, true), ('mnth', 1, 12, true), ('hr', 0, 23, true),
           ('holiday', 0, 1, true), ('weekday', 0, 6, true), ('workingday', 0, 1, true),
           ('weathersit', 1, 4, true), ('temp', 0, 1, false), ('atemp', 0, 1, false),
           ('hum', 0, 1, false), ('windspeed', 0, 1, false), ('casual', 0, NULL, true),
           ('registered', 0, NULL, true), ('cnt', 0, NULL, true)
), cells AS (
    SELECT instant, column_name, cell, {parse_double_sql("cell")} AS value, parts
    FROM (SELECT *, {parse_double_sql("casual")} + {parse_double_sql("registered")} AS parts FROM bike_hours)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_COLUMNS}))
), judged AS (
    SELECT *, value < low OR value > high OR (whole AND value <> floor(value))
              OR (column_name = 'cnt' AND value <> parts) AS broken
    FROM rules LEFT JOIN cells USING (column_name)
)
SELECT column_name,
       count(instant) FILTER (cell IS NULL) AS null_count,
       count(cell) FILTER (value IS NULL) AS not_number,
       count(value) FILTER (broken) AS out_of_range,
       count(value) FILTER (broken IS NOT TRUE) AS valid_count
FROM judged
GROUP BY column_name
"""

ONE_HOT_SLOTS = f"""
WITH cells AS (
    SELECT instant, {side("instant", 0.7)} AS side,
           unnest([{_CODES}]) AS value, unnest(range(8)) AS block
    FROM ({TYPED_TABLE})
    WHERE list_count([{_CODES}]) = 8
), seen AS (
    SELECT DISTINCT block, value, max(value) OVER (PARTITION BY block) AS largest
    FROM cells WHERE side = 'train'
), slots AS (
    SELECT block, value, (row_number() OVER (ORDER BY block, value) - 1)::INT AS slot
    FROM seen WHERE value < largest
)
SELECT instant, side, (SELECT count(*) FROM slots)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots
FROM cells LEFT JOIN slots USING (block, value)
GROUP BY instant, side
"""

_Z_SCORES = ", ".join(
    f"""coalesce(({name} - avg({name}) FILTER (side = 'train') OVER ())
                 / nullif(stddev_samp({name}) FILTER (side = 'train') OVER (), 0), 0) AS {name}_z"""
    for name in _MEASURES.split(", ")
)

STANDARDIZED_MEASURES = f"""
SELECT instant, side, {_Z_SCORES}
FROM (SELECT *, {side("instant", 0.7)} AS side FROM ({TYPED_TABLE}))
WHERE list_count([{_MEASURES}]) = 4
"""
