-- uses: distinct_receipts, addresses
SELECT if(regexp_full_match(address, '[^@]+@[^@]+'), split_part(address, '@', 2), '(none)') AS domain,
       date_trunc('week', fire_at)::DATE AS week_start,
       count(*) AS n_attempts, count(DISTINCT member_id) AS n_members, count(error) AS n_refused,
       count(error) / count(*) AS refusal_rate,
       avg(epoch_us(sent_at) - epoch_us(fire_at)) / 1e6 AS mean_delay_s
FROM distinct_receipts LEFT JOIN addresses USING (member_id)
GROUP BY ALL
