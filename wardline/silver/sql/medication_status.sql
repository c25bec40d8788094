SELECT encounter_id,
       COLUMNS(lambda name: name SIMILAR TO '(.*(formin|ide|zone)|acarbose|miglitol|citoglipton|insulin)'
                            AND name NOT SIMILAR TO '(t|dose)_.*'),
       COLUMNS('^dose_(.*)') AS "\1_clean"
FROM cleaned
