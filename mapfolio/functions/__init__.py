"""Column expressions for geometry, bands, page names and drawing."""
