"""Generic DataFrame operators, independent of the layoff domain: joins, windows, ordering and statistics."""
