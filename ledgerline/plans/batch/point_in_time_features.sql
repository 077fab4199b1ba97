WITH days AS (
    SELECT customer_id, offer_date, count(*) AS offers, avg(amount) AS avg_amount_offered,
        count(*) FILTER (outcome = 'Declined') AS declined, count(*) FILTER (outcome = 'TakeUp') AS takeups
    FROM loan_offers WHERE customer_id IS NOT NULL AND offer_date IS NOT NULL GROUP BY ALL
), with_history AS (
    SELECT now.customer_id, now.offer_date, now.offers, now.avg_amount_offered, (now.takeups > 0)::INTEGER AS label,
        coalesce(sum(past.offers), 0)::BIGINT AS earlier_offers,
        coalesce(sum(past.declined), 0)::BIGINT AS earlier_declined,
        coalesce(sum(past.takeups), 0)::BIGINT AS earlier_takeups,
        min(now.offer_date - past.offer_date)::INTEGER AS days_since_last_offer
    FROM days AS now
    LEFT JOIN days AS past ON now.customer_id = past.customer_id AND past.offer_date < now.offer_date
    GROUP BY ALL
)
SELECT offer.*, booking.* EXCLUDE (customer_id, row_index, amount)
FROM with_history AS offer
LEFT JOIN rolling_features AS booking ON offer.customer_id = booking.customer_id AND txn_date < offer_date
QUALIFY row_number() OVER (PARTITION BY offer.customer_id, offer_date ORDER BY txn_date DESC, row_index DESC) = 1
