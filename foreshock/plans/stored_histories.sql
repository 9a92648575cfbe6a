-- What a warehouse that is up to date holds for each ticker with any rows.
-- uses: sentiment_table, notice_labels, feature_matrix
FROM (SELECT ticker, count(*) AS sentiment_rows, sum(mention_velocity)::BIGINT AS mention_sum,
             sum(sentiment_score) AS score_sum
      FROM sentiment_table GROUP BY ticker)
FULL JOIN (SELECT ticker, count(*) AS label_rows FROM notice_labels WHERE ticker IS NOT NULL GROUP BY ticker)
    USING (ticker)
FULL JOIN (SELECT ticker, count(*) AS matrix_rows, sum(sentiment_score_ma7d) AS matrix_ma7d_sum,
                  count(*) FILTER (label = 1) AS positive_rows
           FROM feature_matrix GROUP BY ticker) USING (ticker)
SELECT ticker, coalesce(COLUMNS('.*_(?:rows|sum)$'), 0) AS '\0'
