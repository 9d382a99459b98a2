WITH recs AS (
    SELECT file_path, unnest(list_filter(string_split(content, '==>>' || chr(10))[1:-2],
                                         lambda r: split_part(r, '|', 1) <> 'asctime')) AS rec
    FROM log_files
)
SELECT CAST(try_strptime(split_part(rec, '|', 1), '%Y.%m.%d/%H.%M.%S') AS DATE) AS log_date,
       regexp_extract(split_part(rec, '|', 7), '^\[(.*)\]$', 1) AS level,
       count(*) AS records,
       count(*) FILTER (WHERE starts_with(array_to_string(list_slice(string_split(rec, '|'), 8, 100000), '|'), 'Traceback')) AS tracebacks,
       count(DISTINCT file_path) AS files
FROM recs GROUP BY ALL
