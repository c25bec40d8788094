SELECT diag_1_clean, len(stays) AS n_stays, p[1] AS p25, p[2] AS p50, p[3] AS p75, p[4] AS p90,
       len([days FOR days IN stays IF days > p[3] + 1.5 * (p[3] - p[1])]) AS n_long_stays
FROM (
    SELECT diag_1_clean, list(n_time_in_hospital) AS stays,
           quantile_cont(n_time_in_hospital::DOUBLE, [0.25, 0.5, 0.75, 0.9]) AS p
    FROM cleaned WHERE n_time_in_hospital IS NOT NULL GROUP BY diag_1_clean
)
