-- The feed without its replays.
SELECT DISTINCT * FROM updates
