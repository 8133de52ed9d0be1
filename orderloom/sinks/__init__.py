"""Writers for report tables, incrementally updated tables, published text files and individual documents."""
