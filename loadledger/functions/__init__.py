"""Column expressions: parsing, date arithmetic, labels and file names."""
