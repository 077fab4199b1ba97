WITH spaced AS (
    SELECT *, offer_date - lag(offer_date) OVER (PARTITION BY customer_id ORDER BY offer_date) AS gap
    FROM loan_offers WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS total_offers, avg(gap) AS avg_inter_offer_time_days,
    count(*) FILTER (outcome = 'Declined') AS declined_outcomes,
    count(*) FILTER (outcome = 'TakeUp') AS success_outcome,
    avg(amount) AS avg_amount_offered,
    (DATE '2022-08-30' - max(offer_date))::INTEGER AS days_since_last_offer,
    (success_outcome > 0)::INTEGER AS label
FROM spaced GROUP BY customer_id
