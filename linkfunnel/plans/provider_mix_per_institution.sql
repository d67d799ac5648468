SELECT institution_name, data_provider, count(*) AS attempts,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY institution_name) AS share,
       count(DISTINCT user_id) AS users
FROM selected_events GROUP BY institution_name, data_provider
