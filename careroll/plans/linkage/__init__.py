"""Record linkage for facility ids: successors, operator networks, near duplicates and sites."""
