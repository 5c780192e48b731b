"""Query plans over the store, the play feed and the pages."""
