"""Jobs and reports for the point ledger and stored balances."""
