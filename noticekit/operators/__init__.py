"""DataFrame-to-DataFrame operators of the notice feeds."""
