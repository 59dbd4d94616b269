"""DataFrame-to-DataFrame transformations, independent of how the input is stored."""
