-- Eight days of KPIs, and the digest of the last.
SELECT *, CASE WHEN day = '2025-04-15' THEN concat_ws(chr(10),
           'Key metrics for ' || day || ':',
           'DAU: ' || dau || ' (organic: ' || organic_users || ', ads: ' || ads_users || ')',
           'views: ' || views, 'likes: ' || likes,
           'CTR: ' || coalesce(printf('%.2f', ctr), 'n/a'),
           'count messages: ' || messages) END AS digest
FROM $daily_kpis WHERE day BETWEEN '2025-04-08' AND '2025-04-15'
