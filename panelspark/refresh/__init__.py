"""Output refresh jobs: the staged daily full refresh, and incremental updates that avoid a full reload."""
