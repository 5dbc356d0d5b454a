"""DataFrame transformations. None of them writes an output."""
