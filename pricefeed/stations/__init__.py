"""Station-level analysis: descriptions, price histories and competitors."""
