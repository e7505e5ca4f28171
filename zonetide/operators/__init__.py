"""Source-agnostic DataFrame operators that take key and column names as arguments."""
