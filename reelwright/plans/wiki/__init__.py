"""Scraped wiki pages: cleaning, profiling and drift detection."""
