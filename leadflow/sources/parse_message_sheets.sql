WITH sheet_headers AS (
    SELECT file_path, sheet_name, cells AS header FROM message_sheet_rows WHERE row_no = 1
),
cells AS (
    SELECT r.file_path, r.sheet_name, r.row_no, h.header, unnest(r.cells) AS value,
           unnest(range(1, len(r.cells) + 1)) AS pos
    FROM message_sheet_rows r JOIN sheet_headers h USING (file_path, sheet_name)
    WHERE r.row_no >= 2
)
SELECT file_path, sheet_name, row_no, header[pos] AS header, value,
       TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_(\d+)\.', 1) AS INTEGER) AS acct
FROM cells
WHERE value IS NOT NULL AND header[pos] IS NOT NULL AND header[pos] <> ''
