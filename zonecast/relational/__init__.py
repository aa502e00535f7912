"""Domain-independent joins, windows and row numbering that stay parallel under data skew."""
