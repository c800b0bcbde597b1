"""Transforms and reports: functions that take DataFrames and return a DataFrame without modifying any table."""
