"""DataFrame-to-DataFrame operators over the exports and the mart."""
