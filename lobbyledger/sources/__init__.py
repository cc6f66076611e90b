"""Filing data sources: Parquet tables, JSON pages, CSV extracts and the paginated filing API."""
