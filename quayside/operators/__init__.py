"""Generic DataFrame operators; they know no shipping column names."""
