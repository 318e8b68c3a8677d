"""Previews of each source, in file order."""
