WITH tolls AS (
    SELECT toll, arg_max(account, sheet_row) AS account
    FROM toll_accounts GROUP BY toll
)
SELECT toll, account FROM tolls
