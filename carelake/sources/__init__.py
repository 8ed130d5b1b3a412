"""Reading raw extracts, loading them into validated source tables, storage."""
