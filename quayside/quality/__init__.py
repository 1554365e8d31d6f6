"""Data quality checks that profile source feeds and detect data loss or corruption on load."""
