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
),
sheet_headers AS (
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
),
labels AS (
    SELECT lead_email_form AS label, arg_max(af_prac_id, sheet_row) AS practice_id
    FROM practice_directory WHERE lead_email_form IS NOT NULL GROUP BY lead_email_form
),
forms AS (
    SELECT s.submitted, s.af_acct, s.lead_name, s.lead_phone, s.city, s.af_msg_id, s.send_to_emails,
           CAST(s.submitted AS DATE) AS lead_delivery_date, l.practice_id
    FROM (
        SELECT coalesce(
                 CASE WHEN regexp_full_match(date_submitted, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                      THEN try_strptime(date_submitted, '%Y-%m-%d %H:%M:%S') END,
                 CASE WHEN regexp_full_match(date_submitted, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                      THEN try_strptime(date_submitted, '%Y-%m-%dT%H:%M:%S') END,
                 CASE WHEN regexp_full_match(date_submitted, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M')
                      THEN try_strptime(date_submitted, '%m/%d/%Y %I:%M:%S %p') END,
                 CASE WHEN regexp_full_match(date_submitted, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                      THEN try_strptime(date_submitted, '%m/%d/%Y %H:%M') END) AS submitted,
               af_acct, lead_name, lead_phone, city,
               TRY_CAST(NULLIF(regexp_replace(af_msg_id, '[^0-9]', '', 'g'), '') AS BIGINT) AS af_msg_id,
               send_to_emails, practice
        FROM form_submissions
    ) s LEFT JOIN labels l ON l.label = s.practice
),
leads AS (
    SELECT acct AS af_acct, call_date AS lead_delivery_date, practice_id, callerid, caller_name,
           phone AS caller_phone, connected AS processed, history AS af_logs, dispo AS af_dispo,
           'AF' AS delivery_code
    FROM messages
    WHERE practice_id IS NOT NULL AND practice_id <> 0 AND callerid IS NOT NULL
    UNION ALL
    SELECT af_acct, lead_delivery_date, practice_id, af_msg_id AS callerid, lead_name AS caller_name,
           lead_phone AS caller_phone, submitted AS processed, NULL AS af_logs, NULL AS af_dispo,
           'IH' AS delivery_code
    FROM forms
    WHERE practice_id IS NOT NULL AND lead_name IS NOT NULL AND af_acct IS NOT NULL
      AND af_msg_id IS NOT NULL
),
flagged AS (
    SELECT c.*, EXISTS (SELECT 1 FROM leads l WHERE l.callerid = c.number_orig AND l.af_acct = c.acct_af) AS matched
    FROM calls c
)
SELECT acct_af, dispo_code, count(*) AS calls, count(*) FILTER (WHERE number_orig = 0) AS withheld,
       sum(duration_seconds) AS total_seconds, count(*) FILTER (WHERE matched) AS matched
FROM flagged GROUP BY acct_af, dispo_code
