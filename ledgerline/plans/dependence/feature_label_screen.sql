SELECT feature, avg(x) FILTER (label = 1) AS mean_takers, avg(x) FILTER (label = 0) AS mean_others,
    if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS label_correlation,
    (avg(mean_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    coalesce(auc IN (0, 1), false) AS leaks_label
FROM ranked_feature_values GROUP BY feature
