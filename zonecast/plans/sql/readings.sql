-- uses: latest_per_zone
SELECT *, date_trunc('month', forecast_date)::DATE AS month_start FROM latest_per_zone WHERE temp_c BETWEEN -90 AND 60
