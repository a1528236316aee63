"""Reading and landing data: tables, CSV exports, zip archives, the bronze store, catalog tables."""
