WITH k AS (SELECT {company_key:company} AS company, {payment_key:payment_type} AS payment, trip_total FROM silver_trips)
SELECT company, payment, GROUPING(company) = 1 AS all_companies, GROUPING(payment) = 1 AS all_payments,
       count(*) AS trips, sum(trip_total) AS revenue
FROM k GROUP BY CUBE (company, payment)
