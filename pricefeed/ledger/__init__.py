"""The run ledger: job run tracking and status reports."""
