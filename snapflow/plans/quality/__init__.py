"""Data quality reports on the completeness, timeliness and validity of feeds and polling."""
