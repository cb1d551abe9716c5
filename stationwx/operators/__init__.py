"""Table jobs: temperature, precipitation, regional climate, forecasts, data quality, maintenance."""
