SELECT age,
       row_number() OVER (PARTITION BY age ORDER BY sum(back_30d) DESC, count(*) DESC, diag_1_clean)::INT AS rank_no,
       diag_1_clean, count(*) AS n_encounters, sum(back_30d)::BIGINT AS n_readmitted_30d
FROM cleaned WHERE diag_1_clean IS NOT NULL
GROUP BY age, diag_1_clean HAVING sum(back_30d) > 0
QUALIFY rank_no <= 10
