-- The terms that the SQL statements of the queries share, each defined once.
WITH
days AS (
    SELECT *, substr(d, 3)::INT AS d_num, strftime(date, '%Y%m%d')::INT AS date_key,
           (dense_rank() OVER (ORDER BY wm_yr_wk))::INT AS week_seq,
           strftime(date, '%m-%d') = '12-25' AS is_christmas
    FROM calendar
),

-- A line is sound if its codes are well formed and each extends its parent's.
lines AS (
    SELECT *, coalesce(
        cat_id IN ('FOODS', 'HOBBIES', 'HOUSEHOLD') AND state_id IN ('CA', 'TX', 'WI')
        AND dept_id = cat_id || regexp_extract(dept_id, '_[0-9]+$') AND dept_id <> cat_id
        AND item_id = dept_id || regexp_extract(item_id, '_[0-9]{3}$') AND item_id <> dept_id
        AND store_id = state_id || regexp_extract(store_id, '_[0-9]+$') AND store_id <> state_id,
        false) AS is_sound
    FROM sales_raw
),
day_cells AS (
    SELECT * EXCLUDE (cell), lower(cell.name) AS d, cell.units AS units
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS cell FROM lines)
    WHERE cell.units IS NOT NULL AND regexp_full_match(cell.name, '[dD]_[0-9]+')
),

-- One row per sound series and observed day: the last loaded cell that isn't negative.
daily AS (
    SELECT c.*, d_num, date, date_key, wm_yr_wk, year, is_christmas,
           event_name_1, event_type_1, event_name_2,
           CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx ELSE snap_wi END = 1
               AS is_snap
    FROM day_cells c JOIN days USING (d)
    WHERE is_sound AND units >= 0 AND d_num <= 1941
    QUALIFY row_number() OVER (
        PARTITION BY item_id, store_id, d
        ORDER BY c._loaded_at DESC, c._source_file DESC, _source_row DESC) = 1
),
typical_sales AS (
    SELECT item_id, store_id, median(units) FILTER (units > 0) AS median_nonzero
    FROM daily GROUP BY ALL
),
store_days AS (
    SELECT store_id, date, is_christmas, sum(units)::BIGINT AS units, count(*) AS n_series
    FROM daily GROUP BY ALL
),
store_medians AS (
    SELECT a.*, median(b.units) AS rolling_median
    FROM store_days a
    JOIN store_days b ON a.store_id = b.store_id AND b.date BETWEEN a.date - 14 AND a.date + 14
    GROUP BY ALL
),
chain_days AS (SELECT date, is_christmas, sum(units)::BIGINT AS units FROM daily GROUP BY ALL),
chain_medians AS (
    SELECT a.*, median(b.units) AS rolling_median
    FROM chain_days a JOIN chain_days b ON b.date BETWEEN a.date - 14 AND a.date + 14
    GROUP BY ALL
),

prices AS (
    SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price
    FROM sell_prices
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND sell_price > 0
      AND wm_yr_wk IN (SELECT wm_yr_wk FROM calendar)
    GROUP BY ALL
),
launches AS (
    SELECT store_id, item_id, min(wm_yr_wk) AS launch_wm_yr_wk,
           median(sell_price::DECIMAL(11, 3)) AS median_price
    FROM prices GROUP BY ALL
),
price_spans AS (
    SELECT store_id, item_id, min(date) AS launch_date, min(week_seq) AS first_seq,
           max(week_seq) AS last_seq, count(DISTINCT wm_yr_wk) AS n_weeks,
           last_seq - first_seq + 1 - n_weeks AS n_gap_weeks
    FROM prices JOIN days USING (wm_yr_wk) GROUP BY store_id, item_id
),

enriched AS (
    SELECT r.*, sell_price, (units * sell_price::DECIMAL(31, 2))::DECIMAL(31, 2) AS revenue,
           launch_wm_yr_wk, median_nonzero,
           coalesce(wm_yr_wk < launch_wm_yr_wk, true) AS is_pre_launch,
           EXISTS (FROM store_closures c WHERE c.store_id = r.store_id AND c.date = r.date)
               AS is_store_closed,
           coalesce(units >= 20 AND units > 10 * median_nonzero, false) AS is_sales_spike
    FROM daily r
    JOIN typical_sales USING (item_id, store_id)
    LEFT JOIN prices USING (item_id, store_id, wm_yr_wk)
    LEFT JOIN launches USING (item_id, store_id)
),

-- Open rows are the days on which a sale was possible; active ones start at the first sale.
open_rows AS (FROM enriched WHERE NOT (is_pre_launch OR is_christmas OR is_store_closed)),
active AS (
    SELECT item_id, store_id, date, d_num, units FROM open_rows
    QUALIFY d_num >= min(d_num) FILTER (units > 0) OVER (PARTITION BY item_id, store_id)
),
active_history AS (
    SELECT *, count(*) OVER recent AS days_56, sum(units) OVER recent AS units_56,
           count(*) OVER earlier AS days_hist, sum(units) OVER earlier AS units_hist,
           sum(units::HUGEINT * units) OVER earlier AS units_sq_hist,
           count(*) FILTER (units > 0) OVER earlier AS sales_before
    FROM active
    WINDOW in_order AS (PARTITION BY item_id, store_id ORDER BY date),
           recent AS (in_order ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING),
           earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
run_extents AS (
    SELECT item_id, store_id, min(date) AS run_start_date, max(date) AS run_end_date,
           count(*) AS run_length
    FROM active_history WHERE units = 0 GROUP BY item_id, store_id, sales_before
),
runs AS (
    SELECT r.*, if(days_56 >= 28, units_56 / days_56, NULL) AS local_rate,
           units_hist / days_hist AS hist_mean,
           (days_hist * units_sq_hist - units_hist * units_hist) / days_hist ** 2 AS hist_var,
           if(hist_var > 1.0001 * hist_mean, hist_mean ** 2 / (hist_var - hist_mean), NULL) AS nb_k,
           coalesce(local_rate >= 1 AND run_length >= 14, false) AS conservative,
           coalesce(run_length >= 7 AND run_length
               * if(nb_k IS NULL, -local_rate, -nb_k * ln(1 + local_rate / nb_k)) < ln(0.001),
               false) AS nb
    FROM run_extents r
    JOIN active_history h
      ON (h.item_id, h.store_id, h.date) = (r.item_id, r.store_id, r.run_start_date)
),
rules AS (SELECT unnest(['conservative', 'nb']) AS rule),
runs_by_rule AS (
    SELECT 'conservative' AS rule, * FROM runs WHERE conservative
    UNION ALL SELECT 'nb', * FROM runs WHERE nb
),
stockout_days AS (
    SELECT r.*, a.date
    FROM runs r JOIN active a USING (item_id, store_id)
    WHERE (conservative OR nb) AND a.date BETWEEN run_start_date AND run_end_date
),

date_dimension AS (
    SELECT date_key, date, d, d_num, wm_yr_wk, (wm_yr_wk // 100 + 1900)::INT AS wm_fiscal_year,
           (wm_yr_wk % 100)::INT AS wm_week_of_year, week_seq, weekday, wday,
           wday <= 2 AS is_weekend, day(date)::INT AS day_of_month, month,
           quarter(date)::INT AS quarter, year,
           event_name_1, event_type_1, event_name_2, event_type_2,
           event_name_1 IS NOT NULL AS is_event_day,
           list_count([event_name_1, event_name_2])::INT AS n_events,
           is_christmas AS is_christmas_closed, d_num > 1941 AS is_forecast_horizon,
           date - 364 AS date_ly_364,
           if(d_num > 364, strftime(date - 364, '%Y%m%d')::INT, NULL) AS date_key_ly_364
    FROM days
),
fact AS (
    SELECT date_key, item_id, store_id, state_id, units, sell_price, revenue,
           is_pre_launch, is_store_closed, is_sales_spike,
           coalesce(conservative, false) AS is_suspected_stockout_conservative,
           coalesce(nb, false) AS is_suspected_stockout_nb, week_idx, _loaded_at
    FROM enriched LEFT JOIN stockout_days USING (item_id, store_id, date)
),

-- The star that the day cells would give without any cleaning.
uncleaned_fact AS (SELECT c.*, date, d_num FROM day_cells c JOIN days USING (d)),
uncleaned_items AS (SELECT DISTINCT item_id, dept_id, cat_id FROM day_cells),
uncleaned_stores AS (SELECT DISTINCT store_id, state_id FROM day_cells),

series_revenues AS (
    SELECT item_id, store_id, coalesce(sum(revenue), 0) AS revenue FROM enriched GROUP BY ALL
),
revenue_classes AS (
    SELECT *, row_number() OVER ranked AS revenue_rank,
           sum(revenue) OVER ranked / nullif(sum(revenue) OVER (), 0) AS cumulative_share,
           CASE WHEN 100 * (sum(revenue) OVER ranked - revenue) < 80 * sum(revenue) OVER () THEN 'A'
                WHEN 100 * (sum(revenue) OVER ranked - revenue) < 95 * sum(revenue) OVER () THEN 'B'
                ELSE 'C' END AS abc_class
    FROM series_revenues WINDOW ranked AS (ORDER BY revenue DESC, item_id, store_id)
),
demand_classes AS (
    SELECT item_id, store_id, n_days, n_demands, n_days / n_demands AS adi,
           (n_demands * squares - total * total) / (total * total) AS cv2,
           [['smooth', 'erratic'], ['intermittent', 'lumpy']]
               [if(100 * n_days < 132 * n_demands, 1, 2)]
               [if(100 * n_demands * squares < 149 * total * total, 1, 2)] AS demand_class
    FROM (
        SELECT item_id, store_id, count(*) AS n_days, count(*) FILTER (units > 0) AS n_demands,
               sum(units) AS total, sum(units::HUGEINT * units) AS squares
        FROM active GROUP BY ALL
    )
),

-- A pair is a forecast value with the open row of its day; a block is L pairs in a row.
forecast_values AS (
    SELECT model, first_day, item_id, store_id, first_day + substr(step, 2)::INT - 1 AS d_num,
           forecast
    FROM (
        FROM submitted_forecasts
        WHERE model IS NOT NULL AND first_day IS NOT NULL
          AND item_id IS NOT NULL AND store_id IS NOT NULL
        QUALIFY submission_id
            = max(submission_id) OVER (PARTITION BY model, first_day, item_id, store_id)
    ) UNPIVOT (forecast FOR step IN (COLUMNS('^f[0-9]+$')))
),
pairs AS (
    SELECT model, first_day, forecast, o.*
    FROM forecast_values JOIN open_rows o USING (item_id, store_id, d_num)
),
blocks AS (
    SELECT model, first_day, item_id, store_id, dept_id, lead_days,
           (d_num - first_day) // lead_days AS block_no,
           sum(units) AS actual, sum(units - forecast) AS error
    FROM (SELECT *, unnest([3, 7, 14]) AS lead_days FROM pairs)
    GROUP BY ALL HAVING count(*) = lead_days
),

-- The baselines, for the last twelve windows, the horizon and any other that a model has forecast.
baseline_windows AS (SELECT unnest(range(1606, 1915, 28)) AS first_day),
before_window AS (
    SELECT first_day::INT AS first_day, item_id, store_id, d_num, units, revenue
    FROM (FROM baseline_windows UNION SELECT 1942 UNION SELECT first_day FROM pairs)
    JOIN open_rows ON d_num < first_day
),
demands AS (
    SELECT *, position - lag(position, 1, 0) OVER in_order AS gap,
           if(row_number() OVER in_order = 1, 1, 0.1) * 0.9 ** (
               count(*) OVER (PARTITION BY first_day, item_id, store_id)
               - row_number() OVER in_order
           ) AS weight
    FROM (
        SELECT *, row_number() OVER (PARTITION BY first_day, item_id, store_id ORDER BY d_num)
            AS position
        FROM before_window
    )
    WHERE units > 0
    WINDOW in_order AS (PARTITION BY first_day, item_id, store_id ORDER BY d_num)
),
croston_levels AS (
    SELECT first_day, item_id, store_id, 0.95 * sum(weight * units) / sum(weight * gap) AS level
    FROM demands GROUP BY ALL
),
window_levels AS (
    SELECT first_day, item_id, store_id,
           coalesce(avg(units) FILTER (d_num >= first_day - 28), 0) AS mean28,
           coalesce(avg(units) FILTER (d_num >= first_day - 30), 0) AS mean30,
           coalesce(coalesce(sum(units) FILTER (d_num >= first_day - 364), 0) / nullif(
               sum(units) FILTER (d_num BETWEEN first_day - 728 AND first_day - 365), 0), 1)
               AS growth,
           coalesce(sum(revenue) FILTER (d_num >= first_day - 28), 0) AS weight
    FROM before_window GROUP BY ALL
),
baselines AS (
    SELECT w.*, 0::DOUBLE AS zero, coalesce(level, 0) AS croston_sba,
           coalesce(last_week.units, 0)::DOUBLE AS seasonal_naive,
           coalesce(last_year.units, 0)::DOUBLE AS year_ago
    FROM (SELECT *, (first_day + unnest(range(28)))::INT AS d_num FROM window_levels) w
    LEFT JOIN croston_levels USING (first_day, item_id, store_id)
    LEFT JOIN open_rows last_week
      ON last_week.item_id = w.item_id AND last_week.store_id = w.store_id
     AND last_week.d_num = first_day - 7 + (w.d_num - first_day) % 7
    LEFT JOIN open_rows last_year
      ON last_year.item_id = w.item_id AND last_year.store_id = w.store_id
     AND last_year.d_num = w.d_num - 364
),
baseline_pairs AS (
    SELECT method, first_day, item_id, store_id, dept_id, d_num, forecast, units
    FROM (
        FROM baselines UNPIVOT (
            forecast FOR method IN (zero, mean28, mean30, seasonal_naive, year_ago, croston_sba))
    )
    JOIN open_rows USING (item_id, store_id, d_num)
    WHERE first_day IN (FROM baseline_windows)
),
scales AS (
    SELECT first_day, item_id, store_id, weight, avg(change ** 2) AS scale
    FROM window_levels
    JOIN (
        SELECT *, units - lag(units) OVER (PARTITION BY item_id, store_id ORDER BY d_num) AS change
        FROM active
    ) USING (item_id, store_id)
    WHERE d_num < first_day
    GROUP BY ALL HAVING scale > 0
),

-- The blocks of submitted models and rival baselines, and their safety stock before the holdout.
method_blocks AS (
    SELECT model AS method, false AS is_baseline, first_day, item_id, store_id, lead_days, actual,
           error::DOUBLE AS error
    FROM blocks
    UNION ALL
    SELECT method, true, first_day, item_id, store_id, lead_days, sum(units), sum(units - forecast)
    FROM (SELECT *, unnest([3, 7, 14]) AS lead_days FROM baseline_pairs)
    WHERE method NOT IN ('zero', 'mean30')
    GROUP BY method, first_day, item_id, store_id, lead_days, (d_num - first_day) // lead_days
    HAVING count(*) = lead_days
),
holdout_stocks AS (
    SELECT errors.*, earlier[(service_pct * len(earlier) + 99) // 100] AS stock,
           len([error FOR error IN holdout IF error <= stock + 0.000001]) AS n_served,
           coalesce(sell_price, 0) AS price
    FROM (
        SELECT method, is_baseline, item_id, store_id, lead_days,
               list(error ORDER BY error) FILTER (first_day < 1914) AS earlier,
               list(error) FILTER (first_day = 1914) AS holdout, unnest([90, 95, 98]) AS service_pct
        FROM method_blocks GROUP BY method, is_baseline, item_id, store_id, lead_days
    ) errors
    LEFT JOIN (FROM prices JOIN days USING (wm_yr_wk) WHERE d_num = 1914) USING (item_id, store_id)
    WHERE len(earlier) > 0 AND len(holdout) > 0
),

-- The log entries of each week's latest successful load.
successes AS (
    SELECT DISTINCT * FROM load_log
    WHERE table_name = 'SALES_RAW' AND status = 'SUCCESS' AND week_idx IS NOT NULL
),
last_loads AS (
    FROM successes
    QUALIFY rank() OVER (PARTITION BY week_idx ORDER BY loaded_at DESC, batch_id DESC) = 1
),

-- The waiting deliveries: their fields by name, their batches, and the raw table after them.
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM delivery_lines
),
named_fields AS (
    SELECT l.source_file, l.line_no, l.batch_id, l.week_idx, l.arrived_at,
           lower(h.name) AS name, nullif(l.fields[h.position], '') AS value,
           regexp_full_match(h.name, '[dD]_[0-9]+') AS is_day
    FROM split_lines l
    JOIN (
        SELECT source_file, unnest(fields) AS name, generate_subscripts(fields, 1) AS position
        FROM split_lines WHERE line_no = 0
    ) h USING (source_file)
    WHERE l.line_no <> 0
),
batches AS (
    SELECT batch_id, week_idx, arrived_at, count(*) FILTER (line_no <> 0) AS n_lines,
           CASE WHEN week_idx NOT BETWEEN 0 AND 277 THEN 'SKIPPED'
                WHEN batch_id IN (
                    SELECT batch_id FROM named_fields
                    WHERE is_day AND value IS NOT NULL AND NOT (
                        regexp_full_match(value, '-?[0-9]+')
                        AND try_cast(value AS BIGINT) IS NOT NULL)
                ) THEN 'FAILED'
                ELSE 'SUCCESS' END AS status
    FROM delivery_lines GROUP BY batch_id, week_idx, arrived_at
),
standing_batches AS (
    FROM batches WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY week_idx ORDER BY arrived_at DESC, batch_id DESC) = 1
),
delivered_cells AS (
    SELECT max(value) FILTER (name = 'id') OVER line AS id,
           max(value) FILTER (name = 'item_id') OVER line AS item_id,
           max(value) FILTER (name = 'dept_id') OVER line AS dept_id,
           max(value) FILTER (name = 'cat_id') OVER line AS cat_id,
           max(value) FILTER (name = 'store_id') OVER line AS store_id,
           max(value) FILTER (name = 'state_id') OVER line AS state_id,
           name AS d, try_cast(value AS BIGINT) AS units, week_idx, source_file AS _source_file,
           line_no AS _source_row, batch_id AS _batch_id, arrived_at AS _loaded_at
    FROM named_fields
    WHERE batch_id IN (SELECT batch_id FROM standing_batches)
    WINDOW line AS (PARTITION BY source_file, line_no)
    QUALIFY is_day AND value IS NOT NULL
),
cells_after_loading AS (
    SELECT * EXCLUDE (is_sound) FROM day_cells
    WHERE week_idx NOT IN (SELECT week_idx FROM standing_batches)
    UNION ALL BY NAME FROM delivered_cells
)
