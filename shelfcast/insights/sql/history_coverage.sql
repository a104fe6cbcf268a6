SELECT dept_id, count(*) AS n_series, count(first_sale) AS n_sold,
       count(*) FILTER (first_sale <= 1577) AS n_one_year, n_one_year / n_series AS one_year_share,
       count(*) FILTER (launch_wm_yr_wk < first_sale_week) AS n_priced_first
FROM (
    SELECT item_id, store_id, dept_id, launch_wm_yr_wk, min(d_num) FILTER (units > 0) AS first_sale,
           min(wm_yr_wk) FILTER (units > 0) AS first_sale_week
    FROM enriched GROUP BY ALL
)
GROUP BY dept_id
