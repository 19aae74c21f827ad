"""Growth metrics that do not depend on whether a target was met."""
