"""Models trained on the forecast feed: bias correction, imputation, clustering and anomaly detection."""
