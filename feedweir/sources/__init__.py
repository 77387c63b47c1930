"""Data sources: stored tables, JSON files, worksheets and paginated HTTP feeds."""
