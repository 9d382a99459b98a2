SELECT feed, max(modification_time) AS vintage, count(*) AS files FROM (
    SELECT 'calls' AS feed, modification_time FROM feed_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '.*DAILY CALL DETAIL.*\.tab\.gz')
    UNION ALL
    SELECT 'messages', modification_time FROM feed_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'Messages .*_.*\.xlsx')
) GROUP BY feed
