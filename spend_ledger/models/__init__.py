"""Models for churn prediction, cost forecasting and clustering."""
