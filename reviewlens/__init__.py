"""reviewlens: Spark jobs that study reviews of local businesses.

The package loads raw review and business records, prepares and profiles them,
resolves each business's US state from its address, relates owners' replies to
ratings year by year, grades categories by state and price band, and builds the
chart tables of both results. Everything is a lazy DataFrame plan made of native
Spark expressions, so the same code runs on a laptop or a large cluster.
"""
