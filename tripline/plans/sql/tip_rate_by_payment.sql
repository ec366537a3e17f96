SELECT {payment_key:payment_type} AS payment, count(*) AS trips, count(*) FILTER (WHERE tips > 0) AS tipped,
       sum(tips) / sum(fare) AS tip_rate
FROM silver_trips WHERE fare > 0 AND tips IS NOT NULL GROUP BY 1
