-- Every stored row without the five unused columns.
SELECT * EXCLUDE (url, timedelta, kw_min_min, kw_avg_min, kw_min_avg) FROM articles
