"""Incremental updates of warehouse tables from daily deliveries."""
