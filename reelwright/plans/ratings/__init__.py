"""User ratings: counts, distributions and estimates."""
