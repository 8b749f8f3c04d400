"""Load jobs, the star build and the reports, as DataFrame plans."""
