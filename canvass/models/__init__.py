"""Vote count models: forecasting, counting curve clustering and batch anomaly detection."""
