"""Radio play histories on Spark.

Turns saved playlist pages or an extracted play feed into a normalised store
(artists, songs, claimed station minutes and the links between them), loads
new batches into it without duplicates, and answers ranking and discovery
questions over it. Every job is a DataFrame plan; nothing is computed on the
driver.
"""

__all__ = ["schemas", "session", "jobs"]
