"""Writers: warehouse tables, report CSV files and JDBC export."""
