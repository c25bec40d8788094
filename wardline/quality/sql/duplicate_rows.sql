SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze)) AS duplicates_all_rows FROM bronze
