"""DataFrame transformations that build the epidemic tables and reports. They do not read feeds or write outputs."""
