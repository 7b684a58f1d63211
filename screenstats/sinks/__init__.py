"""Writers: tab-separated folders in the dump dialect and single-file reports."""
