"""Column expressions and shift policies used by the reports."""
