-- A full rebuild, with
-- merged_bookings in place of account_transactions
-- merged_customers in place of bank_customers
SELECT rebuilt.* REPLACE (coalesce(DATE '2022-09-06' - last_offer, 0)::INTEGER AS days_since_last_offer)
FROM consolidated_features AS rebuilt
LEFT JOIN (SELECT customer_id, max(offer_date) AS last_offer FROM loan_offers GROUP BY customer_id)
    USING (customer_id)
