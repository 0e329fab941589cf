WITH segments AS (
    SELECT date_trunc('month', timestamp)::DATE AS month, model, use_case,
           count(*) AS ratings, avg(csat_score) AS csat
    FROM inference_logs
    WHERE timestamp IS NOT NULL AND model IS NOT NULL AND use_case IS NOT NULL
      AND csat_score IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT month, sum(ratings) AS ratings, sum(ratings * csat) / sum(ratings) AS csat
    FROM segments GROUP BY month
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM segments),
pairs AS (
    SELECT month, model, use_case, segments.ratings, earlier.ratings AS previous_ratings,
           segments.csat, earlier.csat AS previous_csat,
           coalesce(segments.csat, earlier.csat) AS new_score,
           coalesce(earlier.csat, segments.csat) AS old_score
    FROM segments FULL JOIN earlier USING (month, model, use_case)
)
SELECT pairs.month, model, use_case,
       coalesce(pairs.ratings, 0) / later.ratings AS share,
       coalesce(previous_ratings, 0) / former.ratings AS previous_share,
       pairs.csat, previous_csat,
       (new_score - old_score) * (share + previous_share) / 2 AS score_effect,
       (share - previous_share) * (new_score + old_score - later.csat - former.csat) / 2
           AS mix_effect
FROM pairs
JOIN months AS later ON later.month = pairs.month
JOIN months AS former ON former.month + INTERVAL 1 MONTH = pairs.month
