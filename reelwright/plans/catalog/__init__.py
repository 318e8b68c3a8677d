"""Type casting, rejected-row reporting and profiling for the film catalog."""
