"""Column expressions shared by the operators. All are independent of the session time zone."""
