"""DataFrame -> DataFrame building blocks; each module groups one kind of work."""
