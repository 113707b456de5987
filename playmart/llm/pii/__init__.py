"""PII detection and masking using validated regex matches and a skip-chain conditional random field."""
