"""Input file readers, report writers, and tables that support batch commits."""
