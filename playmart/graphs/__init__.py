"""Graphs of songs, artists and listeners, and the iterative algorithms that run on them.

Each iteration is a join and an aggregation, materialized to the shared scratch folder.
"""
