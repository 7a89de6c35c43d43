SELECT * FROM {{facts}}
