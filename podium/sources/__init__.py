"""Reading and writing tables, landed files and message topics."""
