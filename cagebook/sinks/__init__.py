"""Writers for reports, incrementally updated tables and intermediate results."""
