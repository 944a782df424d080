"""Writers for tables, JSON documents and geospatial formats."""
