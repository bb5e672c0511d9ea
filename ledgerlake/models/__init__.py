"""Models trained on the exports: churn prediction, next-month value, user segmentation and anomaly detection."""
