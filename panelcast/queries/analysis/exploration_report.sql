WITH panel AS {{imputed_demand}},
pooled AS (
    SELECT market_id, count(*) AS n_rows, count(DISTINCT week) AS n_weeks, count(DISTINCT box_type) AS n_box_types,
        min(week) AS first_week, max(week) AS last_week,
        avg(box_orders) FILTER (is_marketing_week) AS campaign,
        avg(box_orders) FILTER (NOT is_marketing_week) AS no_campaign,
        avg(box_orders) FILTER (holiday_week) AS holiday,
        avg(box_orders) FILTER (NOT holiday_week) AS no_holiday
    FROM panel
    GROUP BY market_id
),
correlations AS (
    SELECT market_id,
        nullif(corr(total_orders, weekly_mean), 'NaN'::DOUBLE) AS corr_weekly,
        nullif(corr(total_orders, fortnightly_mean), 'NaN'::DOUBLE) AS corr_fortnightly,
        nullif(corr(orders_std_3w, fortnightly_mean), 'NaN'::DOUBLE) AS corr_volatility
    FROM {{panel_weeks}}
    GROUP BY market_id
)
SELECT market_id, n_rows, n_weeks, n_box_types, first_week, last_week,
    corr_weekly, corr_fortnightly, corr_volatility,
    100 * (campaign - no_campaign) / nullif(no_campaign, 0) AS marketing_effect_pct,
    100 * (holiday - no_holiday) / nullif(no_holiday, 0) AS holiday_effect_pct
FROM pooled JOIN correlations USING (market_id)
