"""Models trained on the log and the catalog: recommendations, scores, segments and forecasts."""
