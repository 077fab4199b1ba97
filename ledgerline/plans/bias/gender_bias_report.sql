SELECT if(gender IN ('F', 'M'), gender, 'other') AS gender_group, count(*) AS customers,
    count(*) FILTER (total_offers > 0) AS offered_customers,
    sum(total_offers)::BIGINT AS offers, sum(label)::BIGINT AS takers,
    customers / sum(customers) OVER () AS customer_share,
    offers / nullif(sum(offers) OVER (), 0) AS offer_share,
    takers / nullif(sum(takers) OVER (), 0) AS taker_share,
    takers / nullif(offered_customers, 0) AS takeup_rate
FROM consolidated_features GROUP BY gender_group
