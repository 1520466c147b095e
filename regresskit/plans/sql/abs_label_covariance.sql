-- Absolute covariance of each numeric column with shares.
WITH records AS (SELECT DISTINCT ON (record_id) * FROM articles),
long AS (
  SELECT records.record_id, v.position, v.col AS "column", v.value
  FROM records, LATERAL (VALUES
    (1, 'timedelta', CASE WHEN (lower(timedelta::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE timedelta::DOUBLE END),
    (2, 'n_tokens_title', CASE WHEN (lower(n_tokens_title::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE n_tokens_title::DOUBLE END),
    (3, 'n_tokens_content', CASE WHEN (lower(n_tokens_content::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE n_tokens_content::DOUBLE END),
    (4, 'n_unique_tokens', CASE WHEN (lower(n_unique_tokens::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE n_unique_tokens::DOUBLE END),
    (5, 'n_non_stop_words', CASE WHEN (lower(n_non_stop_words::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE n_non_stop_words::DOUBLE END),
    (6, 'n_non_stop_unique_tokens', CASE WHEN (lower(n_non_stop_unique_tokens::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE n_non_stop_unique_tokens::DOUBLE END),
    (7, 'num_hrefs', CASE WHEN (lower(num_hrefs::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE num_hrefs::DOUBLE END),
    (8, 'num_self_hrefs', CASE WHEN (lower(num_self_hrefs::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE num_self_hrefs::DOUBLE END),
    (9, 'num_imgs', CASE WHEN (lower(num_imgs::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE num_imgs::DOUBLE END),
    (10, 'num_videos', CASE WHEN (lower(num_videos::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE num_videos::DOUBLE END),
    (11, 'average_token_length', CASE WHEN (lower(average_token_length::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE average_token_length::DOUBLE END),
    (12, 'num_keywords', CASE WHEN (lower(num_keywords::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE num_keywords::DOUBLE END),
    (13, 'data_channel_is_lifestyle', CASE WHEN (lower(data_channel_is_lifestyle::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE data_channel_is_lifestyle::DOUBLE END),
    (14, 'data_channel_is_entertainment', CASE WHEN (lower(data_channel_is_entertainment::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE data_channel_is_entertainment::DOUBLE END),
    (15, 'data_channel_is_bus', CASE WHEN (lower(data_channel_is_bus::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE data_channel_is_bus::DOUBLE END),
    (16, 'data_channel_is_socmed', CASE WHEN (lower(data_channel_is_socmed::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE data_channel_is_socmed::DOUBLE END),
    (17, 'data_channel_is_tech', CASE WHEN (lower(data_channel_is_tech::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE data_channel_is_tech::DOUBLE END),
    (18, 'data_channel_is_world', CASE WHEN (lower(data_channel_is_world::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE data_channel_is_world::DOUBLE END),
    (19, 'kw_min_min', CASE WHEN (lower(kw_min_min::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_min_min::DOUBLE END),
    (20, 'kw_max_min', CASE WHEN (lower(kw_max_min::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_max_min::DOUBLE END),
    (21, 'kw_avg_min', CASE WHEN (lower(kw_avg_min::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_avg_min::DOUBLE END),
    (22, 'kw_min_max', CASE WHEN (lower(kw_min_max::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_min_max::DOUBLE END),
    (23, 'kw_max_max', CASE WHEN (lower(kw_max_max::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_max_max::DOUBLE END),
    (24, 'kw_avg_max', CASE WHEN (lower(kw_avg_max::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_avg_max::DOUBLE END),
    (25, 'kw_min_avg', CASE WHEN (lower(kw_min_avg::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_min_avg::DOUBLE END),
    (26, 'kw_max_avg', CASE WHEN (lower(kw_max_avg::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_max_avg::DOUBLE END),
    (27, 'kw_avg_avg', CASE WHEN (lower(kw_avg_avg::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE kw_avg_avg::DOUBLE END),
    (28, 'self_reference_min_shares', CASE WHEN (lower(self_reference_min_shares::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE self_reference_min_shares::DOUBLE END),
    (29, 'self_reference_max_shares', CASE WHEN (lower(self_reference_max_shares::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE self_reference_max_shares::DOUBLE END),
    (30, 'self_reference_avg_shares', CASE WHEN (lower(self_reference_avg_shares::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE self_reference_avg_shares::DOUBLE END),
    (31, 'weekday_is_monday', CASE WHEN (lower(weekday_is_monday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_monday::DOUBLE END),
    (32, 'weekday_is_tuesday', CASE WHEN (lower(weekday_is_tuesday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_tuesday::DOUBLE END),
    (33, 'weekday_is_wednesday', CASE WHEN (lower(weekday_is_wednesday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_wednesday::DOUBLE END),
    (34, 'weekday_is_thursday', CASE WHEN (lower(weekday_is_thursday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_thursday::DOUBLE END),
    (35, 'weekday_is_friday', CASE WHEN (lower(weekday_is_friday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_friday::DOUBLE END),
    (36, 'weekday_is_saturday', CASE WHEN (lower(weekday_is_saturday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_saturday::DOUBLE END),
    (37, 'weekday_is_sunday', CASE WHEN (lower(weekday_is_sunday::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE weekday_is_sunday::DOUBLE END),
    (38, 'is_weekend', CASE WHEN (lower(is_weekend::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE is_weekend::DOUBLE END),
    (39, 'lda_00', CASE WHEN (lower(lda_00::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE lda_00::DOUBLE END),
    (40, 'lda_01', CASE WHEN (lower(lda_01::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE lda_01::DOUBLE END),
    (41, 'lda_02', CASE WHEN (lower(lda_02::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE lda_02::DOUBLE END),
    (42, 'lda_03', CASE WHEN (lower(lda_03::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE lda_03::DOUBLE END),
    (43, 'lda_04', CASE WHEN (lower(lda_04::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE lda_04::DOUBLE END),
    (44, 'global_subjectivity', CASE WHEN (lower(global_subjectivity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE global_subjectivity::DOUBLE END),
    (45, 'global_sentiment_polarity', CASE WHEN (lower(global_sentiment_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE global_sentiment_polarity::DOUBLE END),
    (46, 'global_rate_positive_words', CASE WHEN (lower(global_rate_positive_words::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE global_rate_positive_words::DOUBLE END),
    (47, 'global_rate_negative_words', CASE WHEN (lower(global_rate_negative_words::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE global_rate_negative_words::DOUBLE END),
    (48, 'rate_positive_words', CASE WHEN (lower(rate_positive_words::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE rate_positive_words::DOUBLE END),
    (49, 'rate_negative_words', CASE WHEN (lower(rate_negative_words::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE rate_negative_words::DOUBLE END),
    (50, 'avg_positive_polarity', CASE WHEN (lower(avg_positive_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE avg_positive_polarity::DOUBLE END),
    (51, 'min_positive_polarity', CASE WHEN (lower(min_positive_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE min_positive_polarity::DOUBLE END),
    (52, 'max_positive_polarity', CASE WHEN (lower(max_positive_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE max_positive_polarity::DOUBLE END),
    (53, 'avg_negative_polarity', CASE WHEN (lower(avg_negative_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE avg_negative_polarity::DOUBLE END),
    (54, 'min_negative_polarity', CASE WHEN (lower(min_negative_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE min_negative_polarity::DOUBLE END),
    (55, 'max_negative_polarity', CASE WHEN (lower(max_negative_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE max_negative_polarity::DOUBLE END),
    (56, 'title_subjectivity', CASE WHEN (lower(title_subjectivity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE title_subjectivity::DOUBLE END),
    (57, 'title_sentiment_polarity', CASE WHEN (lower(title_sentiment_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE title_sentiment_polarity::DOUBLE END),
    (58, 'abs_title_subjectivity', CASE WHEN (lower(abs_title_subjectivity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE abs_title_subjectivity::DOUBLE END),
    (59, 'abs_title_sentiment_polarity', CASE WHEN (lower(abs_title_sentiment_polarity::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE abs_title_sentiment_polarity::DOUBLE END),
    (60, 'shares', CASE WHEN (lower(shares::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE shares::DOUBLE END)
  ) AS v(position, col, value)
),
label AS (SELECT record_id, value AS y FROM long WHERE "column" = 'shares' AND value IS NOT NULL)
SELECT l."column" AS "column", abs(covar_samp(l.value, s.y)) AS abs_cov
FROM long l JOIN label s USING (record_id)
WHERE l.value IS NOT NULL
GROUP BY l."column"
