"""Models trained on traces: failure risk, expected durations, trace clusters, log templates and anomaly detection."""
