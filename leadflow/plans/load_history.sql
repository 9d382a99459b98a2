WITH history AS (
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
)
SELECT * FROM history
