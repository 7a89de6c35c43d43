SELECT ts AS start_time, * EXCLUDE (ts)
FROM {{calendar_parts}} c SEMI JOIN {{facts}} f ON c.ts IS NOT DISTINCT FROM f.start_time
