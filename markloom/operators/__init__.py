"""DataFrame operators: extraction, profiling, markup transforms, similarity."""
