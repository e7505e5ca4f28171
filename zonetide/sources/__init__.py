"""Input readers for typed tables, raw CSV files and GeoJSON shapes."""
