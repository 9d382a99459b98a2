WITH labels AS (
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
)
SELECT submitted, af_acct, lead_name, lead_phone, city, af_msg_id, send_to_emails, lead_delivery_date, practice_id
FROM forms
