"""Models trained on the star schema: risks, lead times, forecasts, segments, recommendations."""
