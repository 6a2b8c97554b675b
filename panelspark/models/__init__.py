"""Statistical models of the epidemic: per-series fits, curve similarity, regressions and forecasts."""
