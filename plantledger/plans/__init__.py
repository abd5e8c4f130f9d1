"""The ledger jobs as DataFrame -> DataFrame functions."""
