WITH tolls AS (
    SELECT toll, arg_max(account, sheet_row) AS account
    FROM toll_accounts GROUP BY toll
)
SELECT i.id, i.connected, CAST(i.duration AS BIGINT) AS duration_seconds, i.number_orig, i.number_dial,
       i.number_term, i.disconnect, i.zip, i.state, i.created, CAST(i.connected AS DATE) AS call_date,
       t.account AS acct_af
FROM inbound_calls i LEFT JOIN tolls t ON t.toll = i.number_dial
WHERE i.connected > TIMESTAMP '2023-03-22 00:00:00'
