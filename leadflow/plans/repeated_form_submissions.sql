SELECT date_submitted, af_acct, lead_name, lead_phone, practice, city, af_msg_id, send_to_emails, count(*) AS copies
FROM form_submissions
GROUP BY ALL HAVING count(*) >= 2
