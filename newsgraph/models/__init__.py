"""Models trained on data from the record store."""
