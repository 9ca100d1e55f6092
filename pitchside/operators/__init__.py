"""Generic relational operators; they take column names and know nothing about football."""
