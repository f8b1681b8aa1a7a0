"""Sales models for clustering, churn, forecasting, recommendations and anomaly detection."""
