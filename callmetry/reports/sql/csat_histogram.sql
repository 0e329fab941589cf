WITH customers AS (${csat_whatif}),
scores AS (
    SELECT 'baseline' AS series, least(greatest(baseline_csat, 1), 5) AS score FROM customers
    UNION ALL
    SELECT 'improved', least(greatest(improved_csat, 1), 5) FROM customers
), spans AS (
    SELECT series, count(*) AS n,
           min(score) - if(min(score) = max(score), 0.5, 0) AS low,
           max(score) + if(min(score) = max(score), 0.5, 0) AS high,
           (high - low) / 50 AS width
    FROM scores GROUP BY 1
), bins AS (
    SELECT series, n, width, bin::INT AS bin,
           bin * width + low AS bin_left,
           if(bin = 49, high, (bin + 1) * width + low) AS bin_right
    FROM (SELECT *, unnest(range(50)) AS bin FROM spans)
)
SELECT bins.series, bin, bin_left, bin_right,
       count(score) AS count, count(score) / (n * width) AS density
FROM bins
LEFT JOIN scores
       ON scores.series = bins.series AND score >= bin_left AND (score < bin_right OR bin = 49)
GROUP BY bins.series, bin, bin_left, bin_right, n, width
