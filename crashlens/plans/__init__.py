"""Query plans: the crash analyses, their variants, profiles and the batch report."""
