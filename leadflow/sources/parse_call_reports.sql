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
)
SELECT * FROM parsed
