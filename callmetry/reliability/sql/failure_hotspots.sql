WITH flagged AS (
    SELECT [strftime(timestamp, '%Y-%m'), model, use_case, plan, region, industry] AS traits,
           is_success
    FROM (${distinct_calls}) LEFT JOIN customer_profiles USING (customer_id)
    WHERE is_success IN (0, 1)
),
slices AS (
    SELECT list_transform(traits, lambda x, i: if((mask >> (i - 1)) & 1 = 1, x, NULL)) AS fixed,
           count(*) AS calls, count(*) FILTER (is_success = 0) AS failures
    FROM flagged, range(64) AS masks(mask)
    WHERE bit_count(mask) <= 3 AND list_count(fixed) = bit_count(mask)
    GROUP BY fixed
),
conditions AS (
    SELECT *, ['month', 'model', 'use_case', 'plan', 'region', 'industry'][place] AS attribute,
           list_transform(fixed, lambda x, i: if(i = place, NULL, x)) AS wider
    FROM slices, range(1, 7) AS places(place)
    WHERE failures >= 20 AND fixed[place] IS NOT NULL
),
hotspots AS (
    SELECT string_agg(attribute, '+' ORDER BY place) AS attributes,
           list_transform(own.fixed, lambda x: coalesce(x, 'all')) AS shown,
           own.calls, own.failures, max(parent.failures / parent.calls * 100) AS parent_rate_pct
    FROM conditions AS own JOIN slices AS parent ON parent.fixed IS NOT DISTINCT FROM own.wider
    GROUP BY own.fixed, own.calls, own.failures
    HAVING bool_and(2 * own.failures * parent.calls >= 3 * parent.failures * own.calls)
)
SELECT attributes, shown[1] AS month, shown[2] AS model, shown[3] AS use_case, shown[4] AS plan,
       shown[5] AS region, shown[6] AS industry, calls, failures,
       failures / calls * 100 AS error_rate_pct, parent_rate_pct
FROM hotspots
