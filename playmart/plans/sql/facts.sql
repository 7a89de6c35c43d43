-- The rows of the fact table, without their ids.
SELECT DISTINCT * FROM {{match_catalog}}
