"""Anomaly detection operators: functions that transform DataFrames or fit small model state from them."""
