"""Column expressions shared by the jobs (text matching, calendars, messages)."""
