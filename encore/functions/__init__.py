"""Column expressions shared by the operators: time zones, calendars, exact rounding, ranking."""
