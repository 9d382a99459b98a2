SELECT af_prac_id AS practice_id, count(*) AS rows,
       CASE WHEN count(af_practice) > 0 THEN list_sort(list_distinct(list(af_practice) FILTER (WHERE af_practice IS NOT NULL))) END AS names,
       CASE WHEN count(af_acct) > 0 THEN list_sort(list_distinct(list(af_acct) FILTER (WHERE af_acct IS NOT NULL))) END AS accounts
FROM practice_directory WHERE af_prac_id IS NOT NULL
GROUP BY af_prac_id HAVING count(*) >= 2
