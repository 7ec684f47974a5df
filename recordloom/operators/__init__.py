"""Generic, skew-tolerant DataFrame operators with no party- or provider-specific logic."""
