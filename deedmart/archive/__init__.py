"""Raw data management: captured feed responses and objects in the raw store."""
