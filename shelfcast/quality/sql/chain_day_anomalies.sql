SELECT date, units, rolling_median, 10 * units < rolling_median AS is_anomalous, is_christmas
FROM chain_medians
