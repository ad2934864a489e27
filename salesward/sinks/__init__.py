"""Writers: all-or-nothing publishing of warehouse tables, JDBC export."""
