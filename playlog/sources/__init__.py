"""Reading tables, saved pages and the play store."""
