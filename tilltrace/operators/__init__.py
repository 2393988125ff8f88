"""DataFrame transformations that can be composed directly or chained with `transform`."""
