"""Reading tables and landed files; writing partitioned tables."""
