"""Sources: the loaded tables, landed raw files and bucket listings."""
