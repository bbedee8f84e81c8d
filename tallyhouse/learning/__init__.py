"""Models trained on usage data: churn, conversion, score drivers, segments and forecasts."""
