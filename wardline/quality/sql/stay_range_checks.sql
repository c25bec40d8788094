SELECT count(*) - count(stay) AS time_in_hospital_invalid_rows,
       count(*) FILTER (stay < 1) AS time_in_hospital_less_than_1,
       count(*) FILTER (stay > 14) AS time_in_hospital_greater_than_14
FROM cleaned
