"""DataFrame transformations. Row-level transformations support both batch and streaming input."""
