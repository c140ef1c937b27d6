-- Final count and total per UTC hour of logging time.
SELECT date_trunc('hour', logged_at) AS window_start, count(*)::BIGINT AS num_trans,
       coalesce(sum(total), 0)::DECIMAL(22,2) AS total_sum
FROM purchases GROUP BY 1
