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
history AS (
    SELECT callerid, delivery_code, practice, caller_name, how_sent, toll,
           cd AS call_date,
           CASE WHEN lead_delivery_date IS NULL THEN cd
                WHEN regexp_full_match(lead_delivery_date, '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(lead_delivery_date, '%Y-%m-%d') AS DATE) END AS lead_delivery_date,
           (coalesce(
               CASE WHEN regexp_full_match(processed, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN try_strptime(processed, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(processed, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
                    THEN try_strptime(processed, '%Y-%m-%d %H:%M') END) AT TIME ZONE 'America/Chicago') AS processed,
           af_acct, af_prac_id
    FROM (
        SELECT *, coalesce(
            CASE WHEN regexp_full_match(call_date, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(call_date, '\d{1,2}/\d{1,2}/\d{4}')
                 THEN CAST(try_strptime(call_date, '%m/%d/%Y') AS DATE) END) AS cd
        FROM billing_history
    )
),
all_leads AS (
    SELECT af_acct, lead_delivery_date, af_prac_id AS practice_id, callerid, caller_name,
           timezone('America/Chicago', processed) AS processed, delivery_code,
           NULL AS af_dispo, NULL AS af_logs, NULL AS caller_phone
    FROM history WHERE lead_delivery_date < DATE '2022-11-04'
    UNION ALL
    SELECT af_acct, lead_delivery_date, practice_id, callerid, caller_name, processed, delivery_code,
           af_dispo, af_logs, caller_phone
    FROM leads WHERE lead_delivery_date >= DATE '2022-11-04'
),
h AS (SELECT af_acct, callerid, practice_id, min(lead_delivery_date) AS first_history_date
      FROM all_leads WHERE lead_delivery_date < DATE '2022-11-04'
        AND af_acct IS NOT NULL AND callerid IS NOT NULL AND practice_id IS NOT NULL GROUP BY ALL),
l AS (SELECT af_acct, callerid, practice_id, min(lead_delivery_date) AS first_live_date, count(*) AS live_deliveries
      FROM leads WHERE lead_delivery_date >= DATE '2022-11-04'
        AND af_acct IS NOT NULL AND callerid IS NOT NULL AND practice_id IS NOT NULL GROUP BY ALL)
SELECT af_acct, callerid, practice_id, first_history_date, first_live_date, live_deliveries
FROM h JOIN l USING (af_acct, callerid, practice_id)
