WITH k AS (SELECT strftime(trip_start, '%Y-%m') AS month, {payment_key:payment_type} AS p FROM silver_trips WHERE trip_start IS NOT NULL)
SELECT month,
  count(*) FILTER (WHERE p = 'credit card') AS credit_card,
  count(*) FILTER (WHERE p = 'cash') AS cash,
  count(*) FILTER (WHERE p = 'mobile') AS mobile,
  count(*) FILTER (WHERE p = 'prcard') AS prcard,
  count(*) FILTER (WHERE p = 'unknown') AS unknown,
  count(*) FILTER (WHERE p = 'no charge') AS no_charge,
  count(*) FILTER (WHERE p = 'dispute') AS dispute,
  count(*) FILTER (WHERE p IS NULL OR p NOT IN ('credit card', 'cash', 'mobile', 'prcard', 'unknown', 'no charge', 'dispute')) AS other,
  count(*) AS total
FROM k GROUP BY month
