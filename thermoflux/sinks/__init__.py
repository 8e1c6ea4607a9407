"""Writers: partitioned tables, model bundles and reports."""
