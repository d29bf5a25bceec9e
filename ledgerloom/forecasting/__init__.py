"""Daily revenue and cost forecasting across all stores, with forecast diagnostics."""
