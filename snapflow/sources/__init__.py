"""Data sources and sinks: recorded tables, landing directories and table stores."""
