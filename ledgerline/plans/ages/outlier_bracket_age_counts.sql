SELECT customer_id, age, count(*) AS peers FROM outlier_peers WHERE age IS NOT NULL GROUP BY ALL
