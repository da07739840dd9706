"""Reading and writing: store tables, layer folders, landed files, CSV and JDBC."""
