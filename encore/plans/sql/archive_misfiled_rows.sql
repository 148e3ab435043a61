-- Archive rows filed under another day than their play, else repeats of an earlier copy of the play.
WITH typed AS (
    SELECT file_path, line_no, listener_id,
        CASE WHEN regexp_matches(played_at_utc, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z)$')
             THEN TRY_CAST(replace(replace(played_at_utc, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS played_at_utc
    FROM play_archive
),
tagged AS (
    SELECT *,
        regexp_extract(file_path, '([^/]*)\.csv$', 1) <> strftime(CAST(played_at_utc AS DATE), '%Y-%m-%d') AS misfiled,
        row_number() OVER (PARTITION BY listener_id, played_at_utc ORDER BY file_path, line_no) > 1 AS repeated
    FROM typed WHERE played_at_utc IS NOT NULL
)
SELECT file_path, line_no, listener_id, played_at_utc,
    CASE WHEN misfiled THEN 'misfiled' ELSE 'repeated' END AS reason
FROM tagged WHERE misfiled OR repeated
