"""Generic, skew-resistant DataFrame operators with no deal or ledger business logic."""
