"""Multi-step jobs: derivations, entity resolution and the whole canonical run."""
