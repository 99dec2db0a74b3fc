"""DataFrame-to-DataFrame operators of the market and warehouse jobs."""
