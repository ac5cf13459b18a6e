"""Column expressions. None uses Python at run time or depends on the session time zone."""
