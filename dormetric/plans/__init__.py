"""Report and job plans: functions from housing tables to DataFrames."""
