"""Models fitted to hourly tables: calibration, correction, forecasting and anomaly detection."""
