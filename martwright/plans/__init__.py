"""Incremental loads that propagate changes from one warehouse layer to the next."""
