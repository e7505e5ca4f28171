"""Output sinks: CSV table layers, GeoJSON maps and streaming upsert tables."""
