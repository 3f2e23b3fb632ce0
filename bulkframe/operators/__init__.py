"""Table-agnostic DataFrame operators for mapping, validation, loading and lookups."""
