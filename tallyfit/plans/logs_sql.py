"""DuckDB reference queries for the jobs in ``logs``."""

WITH_PARSED_LOG = r"""
WITH fields AS (
    SELECT line_id, raw_line, string_split(raw_line, ' ') AS items,
           nullif(regexp_extract(raw_line, '(?s)^(.*) - -', 1), '') AS host,
           nullif(regexp_extract(raw_line, '(?s)^.* - - \[(.*)\]', 1), '') AS time_text,
           nullif(regexp_extract(raw_line, '"([^"]*)"[^"]*$', 1), '') AS request
    FROM access_log
), clocks AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text,
                         '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d '
                         || '[+-]((0\d|1[0-7])[0-5]\d|1800)')
                     AND time_text[8:11] <> '0000'
                THEN try_strptime(time_text[1:20], '%d/%b/%Y:%H:%M:%S') END AS clock,
           if(time_text[22] = '-', -1, 1)
               * (60 * try_cast(time_text[23:24] AS INT) + try_cast(time_text[25:26] AS INT))
               AS offset_minutes
    FROM fields
), log AS (
    SELECT line_id, raw_line, host, time_text, request,
           CASE WHEN regexp_full_match(items[-2], '\d{1,9}')
                THEN items[-2]::INT END AS status,
           CASE WHEN regexp_full_match(items[-1], '\d{1,12}')
                THEN items[-1]::BIGINT END AS reply_bytes,
           clock - to_minutes(offset_minutes) AS ts,
           clock::DATE AS day,
           hour(clock)::INT AS hour
    FROM clocks
)
"""

PARSED_FIELDS = f"""{WITH_PARSED_LOG}
SELECT line_id, host, time_text, request, status, reply_bytes FROM log
"""

REQUEST_TIMES = f"""{WITH_PARSED_LOG}
SELECT line_id, ts, day FROM log
"""

LOAD_COUNTERS = f"""{WITH_PARSED_LOG}
SELECT count(*) AS lines_read,
       count(*) FILTER (good) AS accepted,
       count(*) FILTER (NOT good) AS rejected,
       count(*) FILTER (good AND reply_bytes IS NULL) AS missing_sizes,
       coalesce(sum(reply_bytes) FILTER (good), 0)::BIGINT AS total_bytes
FROM (SELECT *, host IS NOT NULL AND ts IS NOT NULL AND status IS NOT NULL AS good FROM log)
"""

MATCHING_LINES = """
SELECT line_id, raw_line FROM access_log
WHERE contains(raw_line, '15/Aug') AND contains(raw_line, ' 404 ')
"""

FIRST_MATCHES = """
SELECT row_number() OVER (ORDER BY line_id)::INT AS position, line_id, raw_line
FROM access_log WHERE contains(raw_line, '.jp')
ORDER BY line_id LIMIT 5
"""

TRAFFIC_BY_FIELD = f"""{WITH_PARSED_LOG}
SELECT question, requests FROM (
    SELECT count(*) AS total,
           count(*) FILTER (watched) AS host,
           count(*) FILTER (that_day) AS day,
           count(*) FILTER (failed) AS not_found,
           count(*) FILTER (failed AND that_day) AS not_found_day,
           count(*) FILTER (failed AND that_day AND watched) AS not_found_day_host
    FROM (SELECT host = 'gateway.zhelvo.example.com' AS watched,
                 day = DATE '1995-08-15' AS that_day, status = 404 AS failed FROM log)
) UNPIVOT (requests FOR question IN (COLUMNS(*)))
"""

REQUESTS_BY_HOST_SUFFIX = f"""{WITH_PARSED_LOG}
SELECT marker,
       count(*) FILTER (ends_with(host, marker)) AS requests,
       count(DISTINCT host) FILTER (ends_with(host, marker)) AS unique_hosts,
       count(line_id) FILTER (ends_with(host, marker) IS NOT TRUE) AS false_matches
FROM (VALUES ('.jp'), ('.uk')) AS markers(marker) LEFT JOIN log ON contains(raw_line, marker)
GROUP BY marker
"""

TRAFFIC_BY_AREA = f"""{WITH_PARSED_LOG}
SELECT coalesce(area_name, 'unknown') AS area_name, count(*) AS requests,
       count(DISTINCT host) AS unique_hosts
FROM log LEFT JOIN host_suffixes
  ON contains(host, '.') AND suffix = translate(string_split(host, '.')[-1],
                                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz')
WHERE host IS NOT NULL
GROUP BY 1
"""

HOST_RANKING = f"""{WITH_PARSED_LOG}
SELECT host, count(*) AS requests, row_number() OVER (ORDER BY count(*) DESC, host) AS position
FROM log WHERE host IS NOT NULL
GROUP BY host
"""

TOP_HOSTS = f"""
SELECT position::INT AS position, host, requests FROM ({HOST_RANKING}) WHERE position <= 10
"""

DAILY_UNIQUE_HOSTS = f"""{WITH_PARSED_LOG}
SELECT day, count(DISTINCT host) AS unique_hosts
FROM log WHERE day IS NOT NULL AND host IS NOT NULL
GROUP BY day
"""

DAILY_SUMMARY = f"""{WITH_PARSED_LOG}
SELECT day, count(*) AS requests, count(DISTINCT host) AS unique_hosts,
       count(*) FILTER (status = 404) AS not_found,
       coalesce(sum(reply_bytes), 0)::BIGINT AS total_bytes,
       first(host ORDER BY host_requests DESC, host) FILTER (host IS NOT NULL) AS top_host
FROM (SELECT *, count(*) OVER (PARTITION BY day, host) AS host_requests FROM log)
WHERE day IS NOT NULL
GROUP BY day
"""

MEAN_REQUESTS = f"""{WITH_PARSED_LOG}
SELECT *, requests / nullif(unit_count, 0) AS mean_requests FROM (
    SELECT 'day' AS unit, count(day) AS requests, count(DISTINCT day) AS unit_count FROM log
    UNION ALL
    SELECT 'host', count(host), count(DISTINCT host) FROM log
)
"""

VISITS = f"""{WITH_PARSED_LOG}, steps AS (
    SELECT host, ts, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts)) AS silence
    FROM log WHERE host IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY host ORDER BY ts) AS visit
    FROM steps
)
SELECT host, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests
FROM numbered
GROUP BY host, visit
"""

STATUS_COUNTS = f"""{WITH_PARSED_LOG}
SELECT status, count(*) AS requests, count(*) OVER () AS distinct_statuses
FROM log WHERE status IS NOT NULL
GROUP BY status
"""

TRAFFIC_BY_STATUS_CLASS = f"""{WITH_PARSED_LOG}
SELECT status_class, count(line_id) AS requests,
       coalesce(sum(reply_bytes), 0)::BIGINT AS total_bytes
FROM (VALUES (1, 'informational'), (2, 'success'), (3, 'redirect'), (4, 'client_error'),
             (5, 'server_error'), (0, 'other')) AS classes(hundreds, status_class)
LEFT JOIN log ON hundreds = CASE WHEN status BETWEEN 100 AND 599 THEN status // 100 ELSE 0 END
GROUP BY status_class
"""

TRAFFIC_BY_REQUEST_KIND = f"""{WITH_PARSED_LOG}, parts AS (
    SELECT reply_bytes, string_split(request, ' ') AS words,
           string_split(split_part(words[2], '?', 1), '.') AS dotted
    FROM log
)
SELECT CASE WHEN len(words) > 1 AND words[1] ~ '[A-Z]+' THEN words[1] END AS method,
       CASE WHEN words[1] <> '' AND len(dotted) > 1 AND dotted[-1] ~ '[A-Za-z0-9]+'
            THEN lower(dotted[-1]) END AS file_type,
       CASE WHEN len(words) > 1 AND words[-1] ~ 'HTTP/[0-9.]+' THEN words[-1] END AS protocol,
       count(*) AS requests, coalesce(sum(reply_bytes), 0)::BIGINT AS total_bytes
FROM parts
GROUP BY 1, 2, 3
"""

REPLY_SIZE_STATS = f"""{WITH_PARSED_LOG}
SELECT count(reply_bytes) AS sized_lines, count(*) - count(reply_bytes) AS missing_sizes,
       avg(reply_bytes) AS mean_bytes, stddev_samp(reply_bytes) AS stddev_bytes
FROM log
"""

TOP_MISSING_PATHS = f"""{WITH_PARSED_LOG}
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS position, path,
       count(*) AS requests
FROM (SELECT string_split(request, ' ')[2] AS path FROM log WHERE status = 404)
WHERE path <> ''
GROUP BY path
ORDER BY 1 LIMIT 20
"""

WEEKLY_PROFILE = f"""{WITH_PARSED_LOG}
SELECT isodow(day)::INT AS weekday, hour, sum(lines)::BIGINT AS requests,
       count(*) AS active_days, max(lines) AS peak_requests
FROM (SELECT day, hour, count(*) AS lines FROM log WHERE day IS NOT NULL GROUP BY day, hour)
GROUP BY 1, 2
"""

OUTAGES = f"""{WITH_PARSED_LOG}
SELECT *, date_diff('second', last_seen, next_seen) AS gap_seconds
FROM (SELECT lag(ts) OVER (ORDER BY ts) AS last_seen, ts AS next_seen FROM log)
WHERE gap_seconds > 3600
"""

PAGE_TRANSITIONS = f"""{WITH_PARSED_LOG}, views AS (
    SELECT line_id, host, ts, regexp_extract(split_part(request, ' ', 2), '^[^?#]*') AS path
    FROM log
    WHERE host IS NOT NULL AND ts IS NOT NULL AND status IN (200, 304)
), neighbours AS (
    SELECT host, lag(path) OVER in_order AS from_path, path AS to_path,
           epoch(ts) - lag(epoch(ts)) OVER in_order AS seconds
    FROM views
    WHERE path LIKE '%/' OR path LIKE '%.html' OR path LIKE '%.htm'
    WINDOW in_order AS (PARTITION BY host ORDER BY ts, line_id)
)
SELECT from_path, to_path, count(*) AS moves, count(DISTINCT host) AS unique_hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM neighbours WHERE seconds <= 1800
GROUP BY from_path, to_path
"""

WEEKLY_RETENTION = f"""{WITH_PARSED_LOG}, firsts AS (
    SELECT host, date_trunc('week', min(day))::DATE AS cohort_week FROM log
    WHERE host IS NOT NULL AND day IS NOT NULL GROUP BY host
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_hosts FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_later, cohort_hosts,
       count(DISTINCT host) AS active_hosts, count(DISTINCT host) / cohort_hosts AS retention
FROM log JOIN firsts USING (host) JOIN cohorts USING (cohort_week)
WHERE day IS NOT NULL
GROUP BY 1, 2, 3
"""
