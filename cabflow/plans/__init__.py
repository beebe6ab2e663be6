"""The models and reports: functions from input DataFrames to result DataFrames."""
