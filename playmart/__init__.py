"""A song-play data mart on Spark: from raw JSON logs to a star schema and the jobs that use it."""

__version__ = "0.1.0"
