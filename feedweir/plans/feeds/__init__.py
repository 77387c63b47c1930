"""Cross-feed jobs for fetching data and monitoring data quality."""
