"""DataFrame-to-DataFrame operators: validity, ledger, posting, checks, changes, reports."""
