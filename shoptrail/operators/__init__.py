"""DataFrame transformations from raw messages to gold fact tables, and the skew-safe operators they use."""
