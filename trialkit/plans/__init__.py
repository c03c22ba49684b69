"""Jobs over whole tables: conforming, shredding, ledger, reconciliation, profiling."""
