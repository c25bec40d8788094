"""Encounter models: readmission risk, length of stay, patient segments, diagnosis communities and anomaly detection."""
