"""Sources and sinks: catalog tables, SQL queries, CSV folders, Parquet exports."""
