"""Models trained on the cleaned tables, each evaluated with a time-based train/test split."""
