"""DataFrame-to-DataFrame building blocks of the progress measure."""
