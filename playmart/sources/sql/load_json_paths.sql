SELECT * FROM {{load_event_log}}
