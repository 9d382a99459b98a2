SELECT file_path,
       TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), '(\d{4,5}) - ', 1) AS INTEGER) AS file_acct,
       count(*) AS line_count
FROM call_report_lines
WHERE file_path IN (SELECT file_path FROM call_report_lines
                    WHERE line_no = 0 AND position('No records found for report' IN split_part(line, chr(9), 1)) > 0)
GROUP BY file_path
