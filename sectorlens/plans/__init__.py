"""End-to-end jobs over a data folder, published tables and dashboard pages as data."""
