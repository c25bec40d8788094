SELECT received_on, sum(copies)::BIGINT AS n_rows, count(*) AS n_updates,
       count(*) - count(updated_at) AS n_undated, count(*) FILTER (delay > 86400) AS n_late,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM updates other
           WHERE other.encounter_id = m.encounter_id
             AND other.received_at < m.received_at AND other.changed_at > m.changed_at
       )) AS n_outdated
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS delay, count(*) AS copies
    FROM updates GROUP BY ALL
) m
GROUP BY received_on
