"""End-to-end jobs: the four pipeline stages from raw CSV files to the forecast, and the recurring reports."""
