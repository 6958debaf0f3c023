"""Sources and sinks: Parquet tables, CSV drops and reports, the catalog, databases and scratch space."""
