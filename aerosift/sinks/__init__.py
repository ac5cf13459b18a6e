"""Writers for tables and for individually named files."""
