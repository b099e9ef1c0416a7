"""DataFrame -> DataFrame operators of the claims pipeline."""
