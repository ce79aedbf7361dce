"""DataFrame-to-DataFrame operators of the experiment analysis."""
