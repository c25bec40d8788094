WITH codes AS (
    SELECT patient_nbr, diag_code, count(*) OVER (PARTITION BY diag_code) AS n
    FROM encounter_diagnoses WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr, diag_code
)
SELECT a.diag_code AS code_a, b.diag_code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT patient_nbr) FROM codes) / (a.n * b.n) AS lift
FROM codes a JOIN codes b ON a.patient_nbr = b.patient_nbr AND a.diag_code < b.diag_code
GROUP BY a.diag_code, b.diag_code, a.n, b.n HAVING count(*) >= 5
