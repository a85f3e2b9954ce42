"""Multi-table jobs that write the lake, and the named jobs over a folder of landed tables."""
