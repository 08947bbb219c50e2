"""Keeping reports current while task records stream in, and incremental refresh."""
