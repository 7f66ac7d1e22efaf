"""Row-level building blocks: functions that take and return columns."""
