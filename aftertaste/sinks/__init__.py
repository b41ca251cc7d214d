"""Writers for keyed tables, JSON documents and search indexes."""
