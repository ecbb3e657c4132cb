"""Load and profile uploaded spreadsheets, and apply the lists they contain."""
