"""Models trained on the published mappings, stored as tables and fitted and applied with joins."""
