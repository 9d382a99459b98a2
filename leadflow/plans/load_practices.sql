WITH practices AS (
    SELECT af_practice, af_prac_id AS practice_id, af_acct, client_id, lead_ref_id, lead_company,
           status, lead_email_form
    FROM practice_directory
    WHERE coalesce(af_practice, CAST(af_prac_id AS VARCHAR), CAST(af_acct AS VARCHAR),
                   CAST(lead_ref_id AS VARCHAR), CAST(client_id AS VARCHAR), lead_company, status,
                   lead_email_form) IS NOT NULL
)
SELECT * FROM practices
