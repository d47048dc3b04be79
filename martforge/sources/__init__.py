"""Landing files, raw tables and the warehouse store."""
