"""Target tables and other outputs."""
