"""Multi-step workflows that write releases and persistent tables."""
