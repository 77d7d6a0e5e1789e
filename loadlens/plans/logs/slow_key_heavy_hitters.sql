SELECT cache_key, count(*) AS est_entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM slow_entry WHERE cache_key IS NOT NULL
GROUP BY cache_key QUALIFY est_entries >= 0.005 * total_entries
