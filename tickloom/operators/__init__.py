"""DataFrame building blocks: feed transformations and generic skew-resistant operators."""
