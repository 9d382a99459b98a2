WITH sheet_headers AS (
    SELECT file_path, sheet_name, cells AS header FROM message_sheet_rows WHERE row_no = 1
),
sheet_data AS (
    SELECT r.file_path, r.sheet_name, r.row_no, r.cells, h.header
    FROM message_sheet_rows r JOIN sheet_headers h USING (file_path, sheet_name)
    WHERE r.row_no >= 2
),
messages_all AS (
    SELECT file_path, sheet_name, row_no,
        CASE WHEN regexp_full_match(cells[list_position(header, 'Date/Time')], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(cells[list_position(header, 'Date/Time')], '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(cells[list_position(header, 'Date/Time')], '\d+(\.\d+)?') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(cells[list_position(header, 'Date/Time')] AS DECIMAL(30,12)) * 86400) AS BIGINT)) END AS connected,
        CASE WHEN regexp_full_match(cells[list_position(header, 'Recording#')], '-?\d+(\.0)?') THEN TRY_CAST(regexp_replace(cells[list_position(header, 'Recording#')], '\.0$', '') AS INTEGER) END AS recording_id,
        CASE WHEN regexp_full_match(cells[list_position(header, 'Caller ID')], '-?\d+(\.0)?') THEN TRY_CAST(regexp_replace(cells[list_position(header, 'Caller ID')], '\.0$', '') AS BIGINT) END AS callerid,
        CASE cells[list_position(header, 'CallType')] WHEN 'Yes' THEN true WHEN 'No' THEN false END AS call_for_ad,
        cells[list_position(header, 'Caller')] AS caller_name,
        cells[list_position(header, 'Phone')] AS phone,
        cells[list_position(header, 'Extension')] AS ext,
        cells[list_position(header, 'State')] AS addr_state,
        cells[list_position(header, 'City')] AS addr_city,
        CASE WHEN regexp_full_match(cells[list_position(header, 'PracticeID')], '-?\d+(\.0)?') THEN TRY_CAST(regexp_replace(cells[list_position(header, 'PracticeID')], '\.0$', '') AS INTEGER) END AS practice_id,
        cells[list_position(header, 'BestTime')] AS besttime,
        cells[list_position(header, 'SentEmailsTo')] AS sent_emails_to,
        cells[list_position(header, 'Reference')] AS reference,
        cells[list_position(header, 'CityID')] AS city_id,
        cells[list_position(header, 'Email')] AS email,
        cells[list_position(header, 'StateCheck')] AS statecheck,
        CASE WHEN regexp_full_match(cells[list_position(header, 'PostalCode')], '-?\d+(\.0)?') THEN TRY_CAST(regexp_replace(cells[list_position(header, 'PostalCode')], '\.0$', '') AS INTEGER) END AS zipcode,
        cells[list_position(header, 'MajorCity')] AS majorcity,
        cells[list_position(header, '_DISPOSITION')] AS dispo,
        cells[list_position(header, 'History')] AS history,
        cells[list_position(header, 'PracticeName')] AS client,
        TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_(\d+)\.', 1) AS INTEGER) AS acct,
        cells[list_position(header, 'Date/Time')] AS raw_date_time
    FROM sheet_data
),
messages AS (
    SELECT *, CAST(connected AS DATE) AS call_date FROM messages_all WHERE raw_date_time IS NOT NULL
)
SELECT acct, dispo, count(*) AS messages,
       count(*) FILTER (WHERE practice_id IS NOT NULL AND practice_id <> 0 AND callerid IS NOT NULL) AS eligible,
       count(DISTINCT callerid) AS callers
FROM messages GROUP BY acct, dispo
