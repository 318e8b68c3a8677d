"""Match wiki pages to the catalog and build the movies table."""
