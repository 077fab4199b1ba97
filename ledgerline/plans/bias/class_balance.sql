SELECT label, count(*) AS customers, customers / sum(customers) OVER () AS customer_share,
    count(*) FILTER (total_offers > 0) AS offered_customers,
    offered_customers / nullif(sum(offered_customers) OVER (), 0) AS offered_share
FROM consolidated_features GROUP BY label
