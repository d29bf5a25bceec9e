"""Data quality: profiling, business rules, foreign key checks, cleaning and ledger reconciliation."""
