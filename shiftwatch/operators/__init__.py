"""Building blocks of the reports: roster, eligible tasks, spans and flags."""
