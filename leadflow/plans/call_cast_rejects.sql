WITH empty_files AS (
    SELECT DISTINCT file_path FROM call_report_lines
    WHERE line_no = 0
      AND position('No records found for report' IN split_part(line, chr(9), 1)) > 0
),
parsed AS (
    SELECT l.file_path, l.line_no,
           TRY_CAST(regexp_extract(regexp_extract(l.file_path, '[^/]*$'), '(\d{4,5}) - ', 1) AS INTEGER) AS file_acct,
           NULLIF(string_split(l.line, chr(9))[3], '') AS connected_date,
           NULLIF(string_split(l.line, chr(9))[4], '') AS connected_time,
           NULLIF(string_split(l.line, chr(9))[5], '') AS number_orig,
           NULLIF(string_split(l.line, chr(9))[6], '') AS number_dial,
           NULLIF(string_split(l.line, chr(9))[7], '') AS number_term,
           NULLIF(string_split(l.line, chr(9))[8], '') AS duration,
           NULLIF(string_split(l.line, chr(9))[10], '') AS dispo_code,
           NULLIF(string_split(l.line, chr(9))[11], '') AS state
    FROM call_report_lines l
    WHERE l.line_no >= 3 AND l.file_path NOT IN (SELECT file_path FROM empty_files)
),
data_lines AS (
    SELECT * FROM parsed
    WHERE connected_date IS NOT NULL AND connected_date NOT IN ('', ' ', 'TOTAL')
),
first_lines AS (
    SELECT * FROM data_lines
    QUALIFY row_number() OVER (PARTITION BY connected_date, connected_time, number_orig, number_dial
                               ORDER BY file_path, line_no) = 1
),
checked AS (
    SELECT *,
        NOT coalesce(regexp_full_match(connected_date, '\d{2}/\d{2}/\d{4}')
                     AND try_strptime(connected_date, '%m/%d/%Y') IS NOT NULL, false) AS bad_date,
        NOT coalesce(regexp_full_match(connected_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), false) AS bad_time,
        NOT coalesce(regexp_full_match(number_orig, '\d+') AND TRY_CAST(number_orig AS BIGINT) IS NOT NULL, false) AS bad_orig,
        NOT coalesce(regexp_full_match(number_dial, '\d+') AND TRY_CAST(number_dial AS BIGINT) IS NOT NULL, false) AS bad_dial,
        NOT coalesce(regexp_full_match(number_term, '\d+') AND TRY_CAST(number_term AS BIGINT) IS NOT NULL, false) AS bad_term,
        duration IS NOT NULL AND NOT regexp_full_match(duration, '\d{1,2}:[0-5]\d:[0-5]\d') AS bad_duration,
        dispo_code IS NOT NULL AND NOT (regexp_full_match(dispo_code, '-?\d+') AND TRY_CAST(dispo_code AS INTEGER) IS NOT NULL) AS bad_dispo
    FROM first_lines
),
walled AS (
    SELECT *,
        CASE WHEN NOT bad_date AND NOT bad_time
             THEN strptime(connected_date || ' ' || connected_time, '%m/%d/%Y %H:%M:%S') END AS wall_clock
    FROM checked
),
dst AS (
    -- US rules (America/Chicago since 2007): clocks skip 02:00-02:59 on the
    -- second Sunday of March and repeat 01:00-01:59 on the first Sunday of November.
    SELECT *,
        CASE
          WHEN wall_clock IS NULL THEN NULL
          WHEN CAST(wall_clock AS DATE) = make_date(year(wall_clock), 3, 1)
                 + CAST((7 - dayofweek(make_date(year(wall_clock), 3, 1))) % 7 + 7 AS INTEGER)
               AND hour(wall_clock) = 2 THEN 'nonexistent'
          WHEN CAST(wall_clock AS DATE) = make_date(year(wall_clock), 11, 1)
                 + CAST((7 - dayofweek(make_date(year(wall_clock), 11, 1))) % 7 AS INTEGER)
               AND hour(wall_clock) = 1 THEN 'ambiguous'
        END AS clock_change
    FROM walled
),
kept_lines AS (
    SELECT * FROM dst
    WHERE NOT (bad_date OR bad_time OR bad_orig OR bad_dial OR bad_term OR bad_duration OR bad_dispo)
      AND clock_change IS NULL
),
tolls AS (
    SELECT toll, arg_max(account, sheet_row) AS account
    FROM toll_accounts GROUP BY toll
),
calls AS (
    SELECT CAST(k.number_orig AS BIGINT) AS number_orig,
           CAST(k.number_dial AS BIGINT) AS number_dial,
           CAST(k.number_term AS BIGINT) AS number_term,
           CAST(split_part(k.duration, ':', 1) AS BIGINT) * 3600
             + CAST(split_part(k.duration, ':', 2) AS BIGINT) * 60
             + CAST(split_part(k.duration, ':', 3) AS BIGINT) AS duration_seconds,
           CAST(k.dispo_code AS INTEGER) AS dispo_code,
           k.state,
           (k.wall_clock AT TIME ZONE 'America/Chicago') AS connected,
           CAST(k.wall_clock AS DATE) AS call_date,
           t.account AS acct_af,
           k.wall_clock, k.file_path, k.line_no, k.file_acct
    FROM kept_lines k LEFT JOIN tolls t ON t.toll = CAST(k.number_dial AS BIGINT)
)
SELECT file_path, line_no, field, value FROM (
    SELECT file_path, line_no, 'connected_date' AS field, connected_date AS value FROM checked WHERE bad_date
    UNION ALL SELECT file_path, line_no, 'connected_time', connected_time FROM checked WHERE bad_time
    UNION ALL SELECT file_path, line_no, 'number_orig', number_orig FROM checked WHERE bad_orig
    UNION ALL SELECT file_path, line_no, 'number_dial', number_dial FROM checked WHERE bad_dial
    UNION ALL SELECT file_path, line_no, 'number_term', number_term FROM checked WHERE bad_term
    UNION ALL SELECT file_path, line_no, 'duration', duration FROM checked WHERE bad_duration
    UNION ALL SELECT file_path, line_no, 'dispo_code', dispo_code FROM checked WHERE bad_dispo
)
