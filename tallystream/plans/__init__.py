"""Transaction and event analyses, implemented as DataFrame transformations."""
