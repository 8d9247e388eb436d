"""Data quality reports for incoming data, the catalog and the warehouse."""
