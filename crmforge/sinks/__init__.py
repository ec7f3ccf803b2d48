"""Writers for entities, issues, manifests and summaries."""
