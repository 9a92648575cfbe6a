-- Entries of any age that contain a layoff keyword.
-- uses: entry_texts
SELECT *, coalesce(epoch_us(fetched_at) - epoch_us(published_at), 0) / 86400e6 AS age_days,
       list_filter(
           ['layoff', 'retrenchment', 'restructuring', 'downsizing', 'workforce reduction', 'job cut',
            'headcount reduction', 'redundanc', 'severance', 'mass termination', 'reduction in force', 'rif'],
           lambda keyword: contains(text, keyword)) AS hits
FROM entry_texts
WHERE len(hits) > 0
