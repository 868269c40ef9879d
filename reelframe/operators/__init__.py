"""DataFrame-to-DataFrame operators; each module covers one family of work."""
