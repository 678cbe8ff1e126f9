"""Generic DataFrame operators that do not depend on any dataset's column names."""
