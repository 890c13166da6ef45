"""DataFrame-to-DataFrame transformations. None of them reads from an input path."""
