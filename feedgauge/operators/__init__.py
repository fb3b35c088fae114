"""DataFrame-to-DataFrame operators that do not depend on paths, the current time or default dates."""
