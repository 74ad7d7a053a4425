"""Review and photo analyses, implemented as DataFrame transformations."""
