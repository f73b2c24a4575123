"""Lake-level plans (catalog, SQL, warehouse) and the runnable jobs."""
