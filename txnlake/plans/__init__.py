"""End-to-end jobs over a folder of lake tables, and the batch and SQL plans."""
