"""Entity resolution for student ids that belong to the same person."""
