WITH labels AS (
    SELECT lead_email_form AS label, arg_max(af_prac_id, sheet_row) AS practice_id
    FROM practice_directory WHERE lead_email_form IS NOT NULL GROUP BY lead_email_form
)
SELECT label, practice_id FROM labels
