"""DuckDB reference queries for the jobs in ``posts``."""

TOKENS = r"""
SELECT post_id,
       CASE WHEN coalesce(text, '') = '' THEN ['']
            WHEN trimmed = '' THEN []
            ELSE regexp_split_to_array(lower(trimmed), '[ \t\n\v\f\r]') END AS tokens
FROM (SELECT *, regexp_replace(text, '[ \t\n\v\f\r]+\z', '') AS trimmed FROM new_posts)
"""
