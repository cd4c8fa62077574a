WITH sums AS (
    SELECT run_name, market_id, box_type, count(*) AS n, count(DISTINCT (m, h)) AS combinations,
        sum(m) AS sm, sum(h) AS sh, sum(r) AS sr,
        n * sm - sm * sm AS mm, n * sh - sh * sh AS hh, n * sum(m * h) - sm * sh AS mh,
        n * sum(m * r) - sm * sr AS mr, n * sum(h * r) - sh * sr AS hr
    FROM (SELECT *, is_marketing_week::INTEGER AS m, holiday_week::INTEGER AS h, -miss AS r FROM {{scored_rows}})
    WHERE split = 'train' AND m + h IS NOT NULL
    GROUP BY run_name, market_id, box_type
),
effects AS (
    SELECT *,
        CASE WHEN combinations >= 3 THEN (hh * mr - mh * hr) / (mm * hh - mh * mh) END AS marketing_effect,
        CASE WHEN combinations >= 3 THEN (mm * hr - mh * mr) / (mm * hh - mh * mh) END AS holiday_effect
    FROM sums
)
SELECT run_name, market_id, box_type, n AS n_rows,
    (sr - marketing_effect * sm - holiday_effect * sh) / n AS intercept, marketing_effect, holiday_effect
FROM effects
