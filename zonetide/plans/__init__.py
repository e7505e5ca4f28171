"""DataFrame transformations for the study. None of them reads or writes tables."""
