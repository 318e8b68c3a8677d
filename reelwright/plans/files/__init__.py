"""Jobs for raw JSON and CSV files in a landing directory."""
