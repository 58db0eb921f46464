"""I/O utilities for declared schemas, tables, CSV files, reports and temporary storage."""
