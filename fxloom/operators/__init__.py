"""DataFrame-to-DataFrame operators of the rate pipeline."""
