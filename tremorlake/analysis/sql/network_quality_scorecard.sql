SELECT
    coalesce(net, 'Unknown') AS net,
    count(*) AS quakes,
    count(*) FILTER (lower(status) = 'reviewed') / count(*) AS reviewed_share,
    count(*) FILTER (gap IS NULL) / count(*) AS missing_gap_share,
    count(*) FILTER (gap > 180) / nullif(count(gap), 0) AS wide_gap_share,
    median(gap) AS median_gap,
    median(rms) AS median_rms,
    median(nst) AS median_nst
FROM {{raw_catalogue}}
GROUP BY ALL
