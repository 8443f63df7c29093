"""I/O for table directories, CSV files, storage layouts and scratch storage."""
