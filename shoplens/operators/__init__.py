"""Generic DataFrame operators. They take column names as parameters and know nothing of
orders or products."""
