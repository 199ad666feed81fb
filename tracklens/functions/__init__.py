"""Column-level helpers: time parsing, calendar arithmetic and closed-form maths."""
