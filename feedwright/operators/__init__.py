"""DataFrame operators over feeds, mappings and edits."""
